"""Where the volume that a desk delivers moved to a new level."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.config import ship_by_value
from orderstar.operators.files import file_order_key

SHORTEST = 7   # files in a run
PENALTY = 3.0  # what a further run must gain, in noise variances times the logarithm of the number of files


def level_runs(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the runs of a series begin, if it is cut so that its squares about the runs' means, plus a price a run, are least.

    The price is ``penalty * v * ln(n)``, v being half the mean square of
    neighbours' differences.  Of equally good cuts the one of fewest runs is
    taken, then that of the earliest boundaries.  The search goes from the end
    to the front and compares every length of the next run.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    y = values - values.mean()
    price = penalty * np.mean(np.diff(y) ** 2) / 2 * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (y, y * y))
    slack = 1e-9 * (squares[-1] + price)  # sums that differ by rounding only are equal
    cost, runs, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = 0.0
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        part = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = part + price + cost[ends]
        good = np.flatnonzero(total <= total.min() + slack)
        best = good[np.argmin(runs[ends[good]])]
        cost[i], runs[i], cut[i] = total[best], runs[ends[best]] + 1, ends[best]
    begins, at = [], 0
    while at < n:
        begins.append(at)
        at = int(cut[at])
    return begins


def _desk_runs(files: pd.DataFrame) -> pd.DataFrame:
    files = files.sort_values("seq")
    y = np.log(files["n_rows"].to_numpy(float))
    begins = level_runs(y)
    ends = [*begins[1:], len(y)]
    names = files["export_file"].to_numpy()
    return pd.DataFrame({
        "desk": files["desk"].iloc[0], "run_no": range(1, len(begins) + 1), "first_file": names[begins],
        "last_file": [names[e - 1] for e in ends], "n_files": [e - b for b, e in zip(begins, ends)],
        "typical_rows": [float(np.exp(y[b:e].mean())) for b, e in zip(begins, ends)]})


def volume_level_shifts(staged: DataFrame) -> DataFrame:
    """Per desk: the runs of files of one level, in order; a run after the first marks a shift.

    Rows are counted before anything is gathered, so a desk's series has one
    number for each of its files, at most one a day.
    """
    files = (staged.groupBy("export_file").agg(F.count("*").alias("n_rows"))
             .withColumn("desk", F.substring_index("export_file", "/", 1)).withColumn("seq", file_order_key("export_file")))
    return files.groupBy("desk").applyInPandas(
        _desk_runs, "desk string, run_no int, first_file string, last_file string, n_files bigint, typical_rows double")


ship_by_value(sys.modules[__name__])

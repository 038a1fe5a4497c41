"""How far each export file's numbers lie from what its desk sent before."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.config import ship_by_value
from orderstar.operators.cleaning import clean_staged_rows
from orderstar.operators.files import file_order_key

POINTS = 200  # of a file's summary; a share read off it is wrong by half a point at most


def _distances(files: pd.DataFrame) -> pd.DataFrame:
    """The files of one desk and measure in order: each against all before it, weighted by their numbers of values."""
    files = files.sort_values("seq")
    summaries = [np.asarray(p, float) for p in files["points"]]
    places = np.unique(np.concatenate(summaries))
    before, n_before, rows = np.zeros(len(places)), 0, []
    for name, n, points in zip(files["export_file"], files["n_values"], summaries):
        share = np.searchsorted(points, places, "right") / len(points)
        if n_before:
            rows.append((name, files["measure"].iloc[0], n, n_before, float(np.abs(share - before / n_before).max())))
        before += n * share
        n_before += n
    return pd.DataFrame(rows, columns=["export_file", "measure", "n_values", "n_earlier", "distance"])


def delivery_drift(staged: DataFrame) -> DataFrame:
    """``export_file, measure, n_values, n_earlier, distance`` for quantity, unit price and lead days.

    ``distance`` is the largest gap between two shares: of the file's values
    at or below a number, and of all earlier values of the desk.  It is 0 for
    equal and 1 for separate distributions.  Every file comes down to equally
    spaced quantiles first, and those of the earlier files add up to their
    common distribution, so the distance is off by one in ``POINTS`` at most
    and each value is read once.
    """
    rows = clean_staged_rows(staged).select(
        "export_file", F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in (
            ("quantity", F.col("quantity")), ("unit_price", F.col("unit_price")),
            ("lead_days", F.datediff("delivery_date", "order_date")))])).alias("m")).select("export_file", "m.*").where("value IS NOT NULL")
    shares = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    files = (rows.groupBy("export_file", "measure")
             .agg(F.count("*").alias("n_values"), F.percentile_approx("value", shares, 10_000).alias("points"))
             .withColumn("desk", F.substring_index("export_file", "/", 1)).withColumn("seq", file_order_key("export_file")))
    return files.groupBy("desk", "measure").applyInPandas(
        _distances, "export_file string, measure string, n_values bigint, n_earlier bigint, distance double")


ship_by_value(sys.modules[__name__])

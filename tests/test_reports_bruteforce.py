"""Later reports against plain versions of their rules."""

import itertools
import math
import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from orderstar import jobs
from orderstar.operators.client_recovery import propose_clients, recovery_quality
from orderstar.operators.typos import name_typos
from orderstar.operators.volume import level_runs
from orderstar.plans.outcomes import staged_row_outcomes
from orderstar.sources.tables import read_table


def _one_error(a, b):
    edits = {a[:i] + a[i + 1:] for i in range(len(a))} | {
        a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    back = {b[:i] + b[i + 1:] for i in range(len(b))}
    return a != b and (b in edits or a in back or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def test_typos_equal_all_pairs(spark, data_dir):
    rng = random.Random(1)
    names = {"".join(rng.choice("ab é😀") for _ in range(rng.randrange(6))) for _ in range(250)} - {""}
    got = {tuple(r) for r in name_typos(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    # Python compares strings by code point too
    assert got == {(a, b) for a, b in itertools.combinations(sorted(names), 2) if _one_error(a, b)} and len(got) > 100
    rows = jobs.misspelt_client_names(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert all(_one_error(r.name_a, r.name_b) and r.name_a < r.name_b and r.n_rows_a and r.n_rows_b for r in rows)


def _all_cuts(y, shortest, penalty):
    """The best cut of a short series, found by trying all of them."""
    n = len(y)
    v = np.mean(np.diff(y) ** 2) / 2
    best = None
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                cost = sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + (k + 1) * penalty * v * math.log(n)
                found = (round(cost, 9), k, cuts)
                best = min(best, found) if best else found
    return [0, *best[2]]


def test_levels_equal_an_exhaustive_search():
    rng = np.random.default_rng(5)
    for trial in range(60):
        n = int(rng.integers(6, 17))
        y = np.repeat(rng.normal(0, 3, n // 3 + 1), 3)[:n] + rng.normal(0, 0.3, n) * (trial % 3)
        assert level_runs(y, 3, 1.5) == _all_cuts(y, 3, 1.5)
    assert level_runs(np.ones(40)) == [0] and level_runs(np.arange(13.0)) == [0]
    assert level_runs(np.array([5.0, 5.1] * 10 + [2.0, 2.1] * 10)) == [0, 20]


def test_volume_covers_every_file(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    runs = jobs.volume_level_shifts(spark, folder).collect()
    files = {r[0] for r in jobs.read_staging(spark, folder).select("export_file").distinct().collect()}
    assert sum(r.n_files for r in runs) == len(files) and {r.first_file for r in runs} <= files


def test_outcomes_agree_with_the_backfill(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = jobs.staged_row_outcomes(spark, folder).collect()
    assert len(rows) == jobs.read_staging(spark, folder).count()
    written, current = defaultdict(int), defaultdict(int)
    for r in rows:
        written[r.export_file] += r.outcome in ("overwritten", "current")
        current[r.order_id] += r.outcome == "current"
    assert max(current.values()) == 1
    log = jobs.run_log_append(spark, folder).where("status = 'SUCCESS'").collect()
    assert log and all(written[r.batch_id] == r.rows_processed for r in log)


def test_drift_lies_close_to_the_exact_distance(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = jobs.clean_staged_rows(spark, folder).select("export_file", "quantity", "unit_price", "order_date", "delivery_date").collect()
    values = defaultdict(list)
    for r in rows:
        lead = (r.delivery_date - r.order_date).days if r.delivery_date and r.order_date else None
        for measure, v in (("quantity", r.quantity), ("unit_price", r.unit_price), ("lead_days", lead)):
            if v is not None:
                values[r.export_file, measure].append(float(v))
    want, before = {}, defaultdict(list)
    for file, measure in sorted(values, key=lambda k: (k[0].rsplit("_", 1)[1], k[0])):
        new, old = np.sort(values[file, measure]), np.sort(before[file.split("/")[0], measure])
        if len(old):
            at = np.concatenate([new, old])
            gap = np.searchsorted(new, at, "right") / len(new) - np.searchsorted(old, at, "right") / len(old)
            want[file, measure] = (len(new), len(old), np.abs(gap).max())
        before[file.split("/")[0], measure] += values[file, measure]
    got = {(r.export_file, r.measure): (r.n_values, r.n_earlier, r.distance) for r in jobs.delivery_drift(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 50
    for key, (n, earlier, distance) in want.items():
        assert got[key][:2] == (n, earlier) and abs(got[key][2] - distance) < 0.011


def test_recovered_clients_are_right(spark, data_dir):
    """Every seventh row loses its client id for the test."""
    staged = jobs.staged(spark, os.path.join(data_dir, "sf0.01"))
    clients = read_table(spark, os.path.join(data_dir, "sf0.01"), "client_dim")
    hidden = F.col("line_no") % 7 == 3
    proposals = propose_clients(staged.withColumn("client_id", F.when(~hidden, F.col("client_id"))), clients).cache()
    assert proposals.count() == staged.where(hidden | F.col("client_id").isNull()).count()
    assert not proposals.where("(proposed_client_id IS NULL) <> (confidence IS NULL)").count()
    quality = recovery_quality(proposals, staged.where(hidden & F.col("client_id").isNotNull())).first()
    assert quality.n_known > 1000 and quality.share_proposed > 0.6 and quality.share_right > 0.95
    assert propose_clients(staged.limit(0), clients).count() == 0

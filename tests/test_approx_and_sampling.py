"""Approximate aggregates within their stated bounds, checked against exact answers."""

import os
from collections import Counter

from pyspark.sql import functions as F

from orderstar import jobs
from orderstar.operators import approx, sampling
from orderstar.operators.analytics import lead_days


def test_distinct_clients_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    view = jobs.view(spark, folder)
    exact = {r.region: r.n for r in view.groupBy("region").agg(F.count_distinct("client_id").alias("n")).collect()}
    for r in approx.approx_distinct_clients_by_region(view).collect():
        e = exact[r.region]
        assert r.approx_clients == e if e < 100 else abs(r.approx_clients - e) <= 0.05 * e


def test_lead_time_quantiles_rank_error(spark, data_dir):
    view = jobs.view(spark, os.path.join(data_dir, "sf0.01"))
    leads = {}
    for r in (view.where("order_date IS NOT NULL AND delivery_date IS NOT NULL")
              .select("region", lead_days().alias("d")).where("d >= 0").collect()):
        leads.setdefault(r.region, []).append(r.d)
    for r in approx.approx_lead_time_quantiles(view).collect():
        values = leads[r.region]
        n = len(values)
        assert r.n_orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(v < got for v in values)
            at_most = sum(v <= got for v in values)
            assert got in values and below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_top_clients_bounds(spark, data_dir):
    staged = jobs.staged(spark, os.path.join(data_dir, "sf0.01"))
    counts = Counter(r.client_id for r in staged.where("client_id IS NOT NULL").select("client_id").collect())
    n = sum(counts.values())
    got = {r.client_id: r.est_rows for r in approx.approx_top_clients(staged.repartition(7)).collect()}
    for cid, c in counts.items():
        if c >= 0.02 * n:
            assert cid in got
    for cid, est in got.items():
        assert counts[cid] >= 0.01 * n and abs(est - counts[cid]) <= 0.001 * n


def test_distinct_orders_by_month(spark, data_dir):
    staged = jobs.staged(spark, os.path.join(data_dir, "sf0.01"))
    from orderstar.operators.files import file_day
    exact = {r.m: (r.n, r.d) for r in staged.groupBy(F.trunc(file_day("export_file"), "MM").alias("m"))
             .agg(F.count("*").alias("n"), F.count_distinct("order_id").alias("d")).collect()}
    for r in approx.approx_distinct_orders_by_month(staged).collect():
        n, d = exact[r.file_month]
        assert r.n_rows == n and abs(r.approx_orders - d) <= 0.03 * d


def test_sample_laws(spark, data_dir):
    staged = jobs.read_staging(spark, os.path.join(data_dir, "sf0.01"))
    sizes = {r.export_file: r.n for r in staged.groupBy("export_file").agg(F.count("*").alias("n")).collect()}
    sample = sampling.sampled_audit_rows(staged, 20, 3)
    rows = sample.collect()
    per_file = Counter(r.export_file for r in rows)
    assert per_file == {f: min(20, n) for f, n in sizes.items()}
    assert len({(r.export_file, r.line_no) for r in rows}) == len(rows)
    keys = {(r.export_file, r.line_no) for r in rows}
    original = {(r.export_file, r.line_no): tuple(r) for r in staged.collect()
                if (r.export_file, r.line_no) in keys}
    assert all(tuple(r) == original[(r.export_file, r.line_no)] for r in rows)
    again = {(r.export_file, r.line_no) for r in sampling.sampled_audit_rows(staged, 20, 3).collect()}
    assert again == {(r.export_file, r.line_no) for r in rows}

"""Reports that compare states of the history: daily backlog, names, month closings, late files, merged clients."""

import datetime as dt
import os

from pyspark.sql import functions as F

from orderstar import jobs
from orderstar.operators import identity
from orderstar.operators.files import file_day, file_order_key
from orderstar.plans.backfill import late_file_impact, replay
from orderstar.plans.initial import initial_load
from orderstar.plans.store import StarStore
from orderstar.sources.tables import read_staging, read_table
from tests.helpers import as_set, lines_frame
from tests.test_loads import FILES, HEADER


def day(n):
    return dt.date(2024, 1, n)


def _tables(spark, folder):
    return [read_table(spark, folder, t) for t in ("client_dim", "product_dim", "order_facts")]


def test_month_closings_equal_loads_that_stop_there(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    staged, tables = read_staging(spark, folder), _tables(spark, folder)
    got = {r.order_month: r for r in jobs.monthly_revenue_restatement(spark, folder).collect()}
    assert got
    days = sorted(r[0] for r in staged.select(file_day("export_file")).distinct().collect())
    # the facts change only when a file loads, so one load per number of files is enough
    for n in range(len(days) + 1):
        start, end = days[n - 1] if n else dt.date.min, days[n] if n < len(days) else dt.date.max
        part = staged.where(file_day("export_file") <= start) if n else staged.limit(0)
        facts = replay(part, *tables, scratch=str(tmp_path / f"stop{n}")).facts
        per_month = {r.m: r for r in facts.groupBy(F.trunc("order_date", "MM").alias("m")).agg(
            F.count("*").alias("n"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue")).collect()}
        for month, r in got.items():
            closes = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
            want = per_month.get(month)
            if start <= closes < end:
                assert (r.closing_orders, r.closing_revenue) == ((want.n, want.revenue) if want else (0, None))
            if n == len(days):
                assert (r.final_orders, r.final_revenue) == (want.n, want.revenue)


def test_late_files_against_two_loads(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    staged, tables = read_staging(spark, folder), _tables(spark, folder)
    files = staged.select("export_file", file_day("export_file").alias("day"),
                          file_order_key("export_file").alias("seq")).distinct().orderBy("seq").collect()
    # made-up arrivals: newest file first, two by two at the same time, every fifth file unannounced
    listed = {r.export_file: dt.datetime(2030, 1, 1) - dt.timedelta(days=i // 2)
              for i, r in enumerate(files) if i % 5}
    manifest = spark.createDataFrame(
        [(r.export_file, "desk", r.day, listed[r.export_file]) for r in files if r.export_file in listed],
        "export_file string, source_system string, export_day date, arrived_at timestamp_ntz")
    arrived = sorted(files, key=lambda r: (listed.get(r.export_file) or dt.datetime.combine(r.day, dt.time(6)), r.seq))
    # the same files under names dated by their turn
    names = spark.createDataFrame([(r.export_file, f"x_{dt.date(2000, 1, 1) + dt.timedelta(days=i):%Y%m%d}.csv")
                                   for i, r in enumerate(arrived)], "export_file string, turn string")
    as_arrived = staged.join(names, "export_file").withColumn("export_file", F.col("turn"))

    def orders(rows, label):
        result = replay(rows, *tables, scratch=str(tmp_path / label))
        facts = (result.facts.join(result.clients, "client_key", "left").join(result.products, "product_key", "left")
                 .select(*jobs.ORDER_OUTPUT_COLUMNS))
        return {r.order_id: r.asDict() for r in facts.collect()}, result
    (by_date, result), (by_arrival, _) = orders(staged, "dated"), orders(as_arrived, "arrived")
    want = set()
    for r in result.batch_rows.select("export_file", "order_id").collect():
        a, b = by_date[r.order_id], by_arrival[r.order_id]
        fields = tuple(sorted(c for c in a if a[c] != b[c]))
        if r.export_file in listed and fields:
            want.add((r.export_file, r.order_id, fields))
    got = {(r.export_file, r.order_id, tuple(r.changed_fields)) for r in late_file_impact(result, manifest).collect()}
    assert got == want and want


def test_initial_load_repeats_and_keeps_its_log(spark, tmp_path):
    store = StarStore(spark, str(tmp_path / "store"))
    # made-up files: one line with a quote that never closes, one file with a header alone
    files = FILES | {"desk/orders_export_20230704.csv": HEADER + "\n"}
    first = sorted(FILES)[0]
    lines = lines_frame(spark, files | {first: files[first] + 'ORD-9;"broken\n'})
    views = []
    for n in (1, 2):
        path = initial_load(store, lines)
        views.append(as_set(jobs.view_of(store)))
        log = store.log().where("batch_id IS NOT NULL").orderBy("log_id").collect()
        assert [r.status for r in log] == ["SUCCESS", "SUCCESS", "FAILURE", "SUCCESS"] * n
        assert [r.rows_processed for r in log][:4] == [4, 2, None, 0]
        bad = spark.read.parquet(f"{path}/quarantine").collect()
        assert [(r.export_file, r.line_no) for r in bad] == [(first, files[first].count("\n") + 1)]
    assert views[0] == views[1]
    assert {r[0] for r in views[0]} == {f"ORD-00000{i}" for i in (1, 2, 3, 5, 6)}
    without_last = {k: v for k, v in files.items() if k in FILES}
    initial_load(store, lines_frame(spark, without_last))
    assert {r.export_file for r in store.staging().collect()} == {sorted(FILES)[-1]}


def test_merged_clients_keep_every_order(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    facts = read_table(spark, folder, "order_facts")
    merged = jobs.merge_duplicate_clients(spark, folder)
    assert as_set(merged.select("order_id", "former_client_key")) == as_set(facts.select("order_id", "client_key"))
    dim = spark.createDataFrame([(3, "a"), (1, "b"), (2, "c"), (9, "d")], "client_key long, client_id string")
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("x", "a"), ("c", "c"), ("d", "c")],
                                     "client_id string, cluster_id string")
    moves = identity.merged_client_keys(dim, clusters)
    assert as_set(moves) == {(3, 1), (9, 2)}
    left = dim.join(moves, "client_key", "left_anti")
    assert as_set(identity.merged_client_keys(left, clusters)) == set()

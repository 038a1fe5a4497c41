"""Surrogate keys, insert-only dimensions and the type-1 option."""

from pyspark.sql import functions as F

from orderstar.operators import dimensions as D
from orderstar.schemas import CLIENT_DIM_SCHEMA
from tests.helpers import staged_rows


def _row(file, line, cid, name):
    """A made-up staged row for the test: only file, line, client id and name matter."""
    return (file, line, "ORD-1", cid, name) + (None,) * 10


def test_assign_keys_is_ordered_unique_and_stable(spark):
    ids = spark.createDataFrame([(f"id-{i:04d}",) for i in range(100, 0, -1)] + [(" odd",), ("é",)],
                                "client_id string")
    keys, n = D.assign_keys(ids, "client_id", "client_key", 500)
    got = sorted((r.client_id, r.client_key) for r in keys.collect())
    assert n == 102 and len({k for _, k in got}) == 102
    assert min(k for _, k in got) > 500
    assert [k for _, k in got] == sorted(k for _, k in got)  # keys increase with id (code points)
    again, _ = D.assign_keys(ids, "client_id", "client_key", 500)
    assert sorted((r.client_id, r.client_key) for r in again.collect()) == got


def test_grow_dimension_keeps_stored_rows_and_names(spark):
    dim = spark.createDataFrame([(5, "CLI-1", "Client Inconnu"), (9, "CLI-2", "Beta")], CLIENT_DIM_SCHEMA)
    staged = staged_rows(spark, [
        _row("a.csv", 1, "CLI-1", "Alpha"), _row("a.csv", 2, "CLI-3", "Zed"), _row("a.csv", 3, "CLI-3", "Ann"),
        _row("a.csv", 4, "CLI-4", None), _row("a.csv", 5, " CLI-1", "Alpha"), _row("a.csv", 6, None, "Nobody")])
    grown, added = D.grow_dimension(dim, staged, D.CLIENT)
    rows = {r.client_id: (r.client_key, r.client_name) for r in grown.collect()}
    assert added == 3
    assert rows["CLI-1"] == (5, "Client Inconnu") and rows["CLI-2"] == (9, "Beta")
    assert rows["CLI-3"][1] == "Ann" and rows["CLI-4"][1] == "Client Inconnu"
    assert rows[" CLI-1"][1] == "Alpha"
    assert all(rows[i][0] > 9 for i in ("CLI-3", "CLI-4", " CLI-1"))


def test_scd1_takes_latest_real_name(spark):
    dim = spark.createDataFrame([(1, "CLI-1", "Old"), (2, "CLI-2", "Kept")], CLIENT_DIM_SCHEMA)
    staged = staged_rows(spark, [
        _row("d/x_20230102.csv", 1, "CLI-1", "Newer"), _row("d/x_20230101.csv", 1, "CLI-1", "New"),
        _row("d/x_20230103.csv", 1, "CLI-1", None), _row("d/x_20230103.csv", 2, "CLI-5", None)])
    rows = {r.client_id: (r.client_key, r.client_name) for r in D.client_name_scd1(dim, staged).collect()}
    assert rows["CLI-1"] == (1, "Newer") and rows["CLI-2"] == (2, "Kept")
    assert rows["CLI-5"][1] == "Client Inconnu" and rows["CLI-5"][0] > 2


def test_first_file_names(spark):
    staged = staged_rows(spark, [
        _row("d/x_20230105.csv", 1, "CLI-7", "Late"), _row("d/x_20230102.csv", 1, "CLI-7", None),
        _row("d/x_20230102.csv", 2, "CLI-7", None)])
    row = D.first_file_names(staged, D.CLIENT).collect()[0]
    assert (row.first_file, row.first_name, row.n_files, row.n_rows) == \
        ("d/x_20230102.csv", "Client Inconnu", 2, 3)


def test_orders_of_one_large_member_are_shared_among_tasks(spark):
    orders = spark.createDataFrame([(f"O{i}", "BIG" if i % 10 else None if i % 20 else f"C{i}") for i in range(2000)],
                                   "order_id string, client_id string")
    members = spark.createDataFrame([("BIG", 1), *[(f"C{i}", i) for i in range(0, 2000, 40)]], "client_id string, client_key int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for how in ("inner", "left"):
            joined = D.join_members(orders, members, "client_id", how, most=50)
            assert max(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()) < 600
            columns = ["order_id", "client_id", "client_key"]
            assert (sorted(map(str, joined.select(columns).collect()))
                    == sorted(map(str, orders.join(members, "client_id", how).select(columns).collect())))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

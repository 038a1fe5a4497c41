"""Reports that use no operational JSON don't read it, and choose the same rows without it."""

import os
import re
from orderstar.plans.backfill import (immutable_field_conflicts, late_file_impact, monthly_revenue_restatement, replay,
                                      upsert_change_summary)
from orderstar.schemas import CLIENT_DIM_SCHEMA, FACT_SCHEMA, PRODUCT_DIM_SCHEMA
from orderstar.sources.tables import facts_as_text
from tests.helpers import as_set, staged_rows


def _row(file, line, order, client, day, status, json):
    return (file, line, order, client, "Name", "PRD-1", "Thing", "2", "3.50", day, None, status, "West", "Rep", json)


# made-up rows: two lines of the first file differ in their JSON alone
ROWS = [_row("east/orders_export_20240301.csv", 1, "ORD-1", "CLI-1", "2024-01-02", "shipped", '{"b":1}'),
        _row("east/orders_export_20240301.csv", 2, "ORD-1", "CLI-1", "2024-01-02", "shipped", '{"a":1}'),
        _row("east/orders_export_20240302.csv", 1, "ORD-1", "CLI-2", "2024-01-02", "pending", "{}")]


def _reads_json(df):
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", df._jdf.queryExecution().executedPlan().toString())
    assert scans
    return any("operational_data" in columns for columns in scans)


def _tables(spark):
    return [spark.createDataFrame([], CLIENT_DIM_SCHEMA), spark.createDataFrame([], PRODUCT_DIM_SCHEMA),
            facts_as_text(spark.createDataFrame([], FACT_SCHEMA))]


def test_a_replay_without_json_gives_the_same_conflicts_and_revenue(spark, tmp_path):
    rows, tables = staged_rows(spark, ROWS), _tables(spark)
    full, narrow = [replay(rows, *tables, scratch=f"{tmp_path}/{j}", with_json=j) for j in (True, False)]
    for report in (immutable_field_conflicts, monthly_revenue_restatement):
        assert as_set(report(full)) == as_set(report(narrow)) != set()


def test_batch_rows_are_written_only_when_used(spark, tmp_path):
    result = replay(staged_rows(spark, ROWS), *_tables(spark), scratch=str(tmp_path))
    assert result.ok_rows.count() == 3 and not os.path.exists(tmp_path / "batch_rows")
    assert result.batch_rows.count() == 2 and os.path.exists(tmp_path / "batch_rows")


def test_order_versions_are_dealt_out_before_they_are_sorted(spark, tmp_path):
    result = replay(staged_rows(spark, ROWS), *_tables(spark), scratch=str(tmp_path))
    plan = result.facts._jdf.queryExecution().executedPlan().toString()
    dealt = plan.rsplit("Exchange hashpartitioning(order_id", 1)
    assert len(dealt) == 2 and "SortAggregate" in dealt[0] and "SortAggregate" not in dealt[1]


def test_counting_changes_writes_no_batch_rows(spark, tmp_path):
    result = replay(staged_rows(spark, ROWS), *_tables(spark), scratch=str(tmp_path))
    assert as_set(upsert_change_summary(result)) == {(ROWS[0][0], 1, 0, 0), (ROWS[2][0], 0, 1, 0)}
    assert not os.path.exists(tmp_path / "batch_rows")


def test_late_files_are_compared_without_writing_batch_rows(spark, tmp_path):
    # the first file comes last; the second order is in no late file
    rows = ROWS + [_row(ROWS[2][0], 2, "ORD-2", "CLI-1", "2024-01-02", "pending", "{}")]
    result = replay(staged_rows(spark, rows), *_tables(spark), scratch=str(tmp_path))
    manifest = spark.sql(f"""SELECT '{ROWS[0][0]}' AS export_file, 'east' AS source_system, DATE'2024-03-01' AS export_day,
                             TIMESTAMP_NTZ'2024-03-05 06:00:00' AS arrived_at""")
    (found,) = late_file_impact(result, manifest).collect()
    assert (found.export_file, found.order_id, found.changed_fields) == (
        ROWS[0][0], "ORD-1", ["client_id", "operational_data", "status"])
    assert not os.path.exists(tmp_path / "batch_rows")

"""Operational reports over the run log and the delivery manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.sources.export_text import strip_line_end

_BATCH_SHAPE = "^([^/]+)/.*_([0-9]{8})[.]csv$"


def load_health(log: DataFrame) -> DataFrame:
    """Per calendar day of execution: runs, successes, failures, rows, distinct batches."""
    status = F.upper("status")
    return (log.groupBy(F.to_date("execution_date").alias("day")).agg(
        F.count("*").alias("runs"),
        F.count_if(status == "SUCCESS").alias("successes"),
        F.count_if(status == "FAILURE").alias("failures"),
        F.sum("rows_processed").cast("bigint").alias("rows_processed"),
        F.count_distinct("batch_id").alias("batches")))


def missing_batches(log: DataFrame) -> DataFrame:
    """Per desk, days between its first and last successful load with no successful load.

    Successful days are aggregated per desk first; only the (desk, first,
    last) range is expanded into calendar days, then anti-joined.
    """
    ok = (log.where(F.upper("status") == "SUCCESS")
          .select(F.regexp_extract("batch_id", _BATCH_SHAPE, 1).alias("desk"),
                  F.try_to_date(F.regexp_extract("batch_id", _BATCH_SHAPE, 2), "yyyyMMdd").alias("day"))
          .where((F.col("desk") != "") & F.col("day").isNotNull())
          .distinct())
    spans = ok.groupBy("desk").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    days = spans.select("desk", F.explode(F.sequence("_lo", "_hi")).alias("missing_day"))
    return days.join(ok.withColumnRenamed("day", "missing_day"), ["desk", "missing_day"], "left_anti")


def unresolved_failures(log: DataFrame) -> DataFrame:
    """Batches whose latest run (by time, then log id) failed."""
    rows = log.where(F.col("batch_id").isNotNull())
    per_batch = rows.groupBy("batch_id").agg(
        F.max_by(F.struct("status", "execution_date", "error_message"),
                 F.struct("execution_date", "log_id")).alias("_last"),
        F.count_if(F.upper("status") == "FAILURE").alias("n_failures"))
    return (per_batch.where(F.upper("_last.status") == "FAILURE")
            .select("batch_id", F.col("_last.execution_date").cast("timestamp").alias("last_failure_at"),
                    F.col("_last.error_message").alias("error_message"), "n_failures"))


def redelivered_files(manifest: DataFrame) -> DataFrame:
    """Files announced two or more times, with arrival span and whether counts agree."""
    agg = manifest.groupBy("export_file").agg(
        F.count("*").alias("n_deliveries"),
        F.min("arrived_at").cast("timestamp").alias("first_arrival"),
        F.max("arrived_at").cast("timestamp").alias("last_arrival"),
        F.min("declared_rows").alias("_lo"), F.max("declared_rows").alias("_hi"))
    same = F.when(F.col("_lo").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("_lo") == F.col("_hi"))
    return agg.where("n_deliveries >= 2").select(
        "export_file", "n_deliveries", "first_arrival", "last_arrival", same.alias("same_count"))


def late_arrivals(manifest: DataFrame) -> DataFrame:
    """Files whose earliest arrival falls on a day after their export day."""
    first = manifest.groupBy("export_file").agg(
        F.min_by(F.struct("source_system", "export_day"), "arrived_at").alias("_f"),
        F.min("arrived_at").alias("first_arrival"))
    out = first.select("export_file", F.col("_f.source_system").alias("source_system"),
                       F.col("_f.export_day").alias("export_day"),
                       F.col("first_arrival").cast("timestamp").alias("first_arrival"),
                       F.datediff(F.to_date("first_arrival"), F.col("_f.export_day")).alias("days_late"))
    return out.where("days_late > 0")


def manifest_reconciliation(manifest: DataFrame, staged_raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Announced versus received files: deliveries, declared and actual rows, and a state."""
    announced = manifest.groupBy("export_file").agg(
        F.count("*").alias("n_deliveries"), F.max("declared_rows").alias("declared_rows"))
    staged_counts = staged_raw.groupBy("export_file").agg(F.count("*").alias("_staged"))
    line_counts = (lines.where((F.col("line_no") > 1) & (strip_line_end("line") != ""))
                   .groupBy("export_file").agg(F.count("*").alias("_lines")))
    line_files = lines.select("export_file").distinct().withColumn("_in_lines", F.lit(True))
    names = (announced.select("export_file").unionByName(staged_counts.select("export_file"))
             .unionByName(line_files.select("export_file")).distinct())
    j = (names.join(announced, "export_file", "left").join(staged_counts, "export_file", "left")
         .join(line_counts, "export_file", "left").join(line_files, "export_file", "left"))
    actual = F.coalesce("_staged", F.when(F.col("_in_lines"), F.coalesce("_lines", F.lit(0))))
    n_del = F.coalesce("n_deliveries", F.lit(0)).cast("bigint")
    state = (F.when(actual.isNull(), "missing_file").when(n_del == 0, "not_announced")
             .when(F.col("declared_rows").isNull(), "unknown_count")
             .when(F.col("declared_rows") == actual, "ok").otherwise("count_mismatch"))
    return j.select("export_file", n_del.alias("n_deliveries"),
                    F.col("declared_rows").cast("int").alias("declared_rows"),
                    actual.cast("bigint").alias("actual_rows"), state.alias("state"))


# ---- reference SQL (DuckDB dialect) over the stored tables, used as test oracles ----

LOAD_HEALTH_SQL = """
SELECT CAST(execution_date AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE upper(status) = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE upper(status) = 'FAILURE') AS failures,
       CAST(sum(rows_processed) AS BIGINT) AS rows_processed,
       count(DISTINCT batch_id) AS batches
FROM run_log GROUP BY 1
"""

MISSING_BATCHES_SQL = """
WITH ok AS (
  SELECT DISTINCT regexp_extract(batch_id, '^([^/]+)/.*_([0-9]{8})[.]csv$', 1) AS desk,
         TRY_STRPTIME(regexp_extract(batch_id, '^([^/]+)/.*_([0-9]{8})[.]csv$', 2), '%Y%m%d')::DATE AS day
  FROM run_log WHERE upper(status) = 'SUCCESS'
), good AS (SELECT * FROM ok WHERE desk <> '' AND day IS NOT NULL),
spans AS (SELECT desk, min(day) AS lo, max(day) AS hi FROM good GROUP BY desk),
days AS (SELECT desk, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_day FROM spans)
SELECT desk, missing_day FROM days
WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.desk = days.desk AND g.day = days.missing_day)
"""

UNRESOLVED_FAILURES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY execution_date DESC, log_id DESC) AS rn,
                  count(*) FILTER (WHERE upper(status) = 'FAILURE') OVER (PARTITION BY batch_id) AS n_failures
           FROM run_log WHERE batch_id IS NOT NULL)
SELECT batch_id, execution_date AS last_failure_at, error_message, n_failures
FROM r WHERE rn = 1 AND upper(status) = 'FAILURE'
"""

REDELIVERED_FILES_SQL = """
SELECT export_file, count(*) AS n_deliveries, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       CASE WHEN count(declared_rows) = 0 THEN NULL ELSE min(declared_rows) = max(declared_rows) END AS same_count
FROM export_files GROUP BY export_file HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT export_file, arg_min(source_system, arrived_at) AS source_system,
       arg_min(export_day, arrived_at) AS export_day, min(arrived_at) AS first_arrival,
       CAST(CAST(min(arrived_at) AS DATE) - arg_min(export_day, arrived_at) AS INTEGER) AS days_late
FROM export_files GROUP BY export_file
HAVING CAST(min(arrived_at) AS DATE) > arg_min(export_day, arrived_at)
"""

MANIFEST_RECONCILIATION_SQL = """
WITH announced AS (
  SELECT export_file, count(*) AS n_deliveries, max(declared_rows) AS declared_rows
  FROM export_files GROUP BY export_file),
staged AS (SELECT export_file, count(*) AS n FROM staging_orders GROUP BY export_file),
line_files AS (SELECT DISTINCT export_file FROM export_lines),
line_counts AS (
  SELECT export_file, count(*) AS n FROM export_lines
  WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '' GROUP BY export_file),
names AS (SELECT export_file FROM announced UNION SELECT export_file FROM staged
          UNION SELECT export_file FROM line_files),
j AS (
  SELECT n.export_file, coalesce(a.n_deliveries, 0) AS n_deliveries, a.declared_rows,
         coalesce(s.n, CASE WHEN lf.export_file IS NOT NULL THEN coalesce(lc.n, 0) END) AS actual_rows
  FROM names n LEFT JOIN announced a USING (export_file) LEFT JOIN staged s USING (export_file)
  LEFT JOIN line_files lf USING (export_file) LEFT JOIN line_counts lc USING (export_file))
SELECT export_file, n_deliveries, CAST(declared_rows AS INTEGER) AS declared_rows,
       CAST(actual_rows AS BIGINT) AS actual_rows,
       CASE WHEN actual_rows IS NULL THEN 'missing_file' WHEN n_deliveries = 0 THEN 'not_announced'
            WHEN declared_rows IS NULL THEN 'unknown_count' WHEN declared_rows = actual_rows THEN 'ok'
            ELSE 'count_mismatch' END AS state
FROM j
"""

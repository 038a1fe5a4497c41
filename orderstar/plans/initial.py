"""The whole chain from raw export lines to loaded tables, starting with an empty star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.files import file_order_key
from orderstar.plans.backfill import replay, write_replay
from orderstar.plans.store import StarStore
from orderstar.sources.export_text import stage_export_lines


def initial_load(store: StarStore, lines: DataFrame) -> str:
    """Create the tables of ``store`` empty and load every export file of ``lines`` in date order.

    Returns the folder of the run.  It holds the staged rows and, under
    ``quarantine``, the lines that could not be staged, with file and line
    number.  Afterwards the staging table holds the last file, as after a daily
    load, and the run log has one new row per file, also for a file without
    rows.  Running it again resets every table but the run log.
    """
    created = store.create()
    staged, quarantine = stage_export_lines(lines)
    quarantine.write.parquet(f"{created.path}/quarantine")
    staged.write.parquet(f"{created.path}/staged_files")
    staged = store.spark.read.parquet(f"{created.path}/staged_files")
    result = replay(staged, store.clients(), store.products(),
                    store.facts().withColumn("operational_data", F.lit(None).cast("string")),
                    scratch=f"{created.path}/scratch")
    files = lines.select(F.col("export_file").alias("batch_id")).distinct()
    without_rows = files.join(result.file_log.select("batch_id"), "batch_id", "left_anti").select(
        "batch_id", F.lit("SUCCESS").alias("status"), F.lit(0).cast("bigint").alias("rows_processed"),
        F.lit(None).cast("string").alias("error_message"), F.lit(0).cast("bigint").alias("rows_rejected"),
        file_order_key("batch_id").alias("seq"))
    result.file_log = result.file_log.unionByName(without_rows)
    last = files.agg(F.max_by("batch_id", file_order_key("batch_id")).alias("export_file"))
    write_replay(store, result, "initial", staging=staged.join(last, "export_file", "left_semi"))
    return created.path

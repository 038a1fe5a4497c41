"""Streaming ingest of raw export files: each file staged exactly once.

Export files (``<desk>/<name>.csv``) are read as text with an explicit line
separator, so a carriage return stays part of its line and is dropped by the
staging rules.  Each micro-batch numbers its lines per file, splits and
cleans them, and writes staged rows and quarantined lines into its own
``epoch=`` folder (overwritten if the micro-batch is replayed).  The file
source's checkpoint guarantees that a finished file is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderstar.config import apply_session_settings
from orderstar.sources.export_text import numbered_lines, stage_export_lines


def start_raw_ingest(spark: SparkSession, inbox: str, staging_table: str, quarantine_table: str,
                     checkpoint: str, files_per_trigger: int = 1000) -> StreamingQuery:
    """Stage the files of ``inbox``; those that wait already are staged together, up to ``files_per_trigger`` at once."""
    apply_session_settings(spark)
    lines = (spark.readStream.format("text").option("lineSep", "\n")
             .option("maxFilesPerTrigger", files_per_trigger)
             .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
             .load(inbox).select("value", "_metadata"))

    def stage(batch: DataFrame, epoch: int) -> None:
        rows, quarantine = stage_export_lines(numbered_lines(batch, inbox))
        rows.write.mode("overwrite").parquet(f"{staging_table}/epoch={epoch}")
        quarantine.write.mode("overwrite").parquet(f"{quarantine_table}/epoch={epoch}")

    return (lines.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())

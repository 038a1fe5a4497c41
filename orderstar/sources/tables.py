"""Readers for the stored tables: staged rows, dimensions, facts and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.config import new_work_dir
from orderstar.functions.json_repair import repair_json_sql
from orderstar.functions.tokens import null_token_sql
from orderstar.schemas import FACT_COLUMNS, STAGED_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs a re-read instead of the whole computation.  The shuffle
    files behind the table go as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, label)}/data"
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition a scan that yields fewer tasks than the cluster has cores.

    Parquet splits at row-group boundaries, so a table written as one large
    row group is read by a single task, and the per-row cleaning (regular
    expressions, JSON parsing) would then run on one core.  A scan that is
    already split finer than the parallelism is left untouched, so on large
    tables this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def read_staging(spark: SparkSession, folder: str, fill_cores: bool = True) -> DataFrame:
    """Staged rows of ``<folder>/staging_orders.parquet``.

    ``fill_cores`` spreads a table of few row groups over the cores; the rows
    are the same either way.
    """
    if not fill_cores:
        return read_table(spark, folder, "staging_orders").select(*STAGED_COLUMNS)
    return spread(read_table(spark, folder, "staging_orders").select(*STAGED_COLUMNS),
                  ["export_file", "line_no"])


def facts_as_variant(facts: DataFrame, canonical: bool = False) -> DataFrame:
    """Facts whose operational JSON is stored as text, with the JSON parsed to VARIANT.

    Text from outside goes through the full repair; ``canonical`` text (what
    this library printed from a variant) is parsed directly.
    """
    op = (F.expr("parse_json(operational_data)") if canonical
          else F.expr(repair_json_sql(null_token_sql("operational_data"))))
    return facts.select(*[op.alias(c) if c == "operational_data" else F.col(c) for c in FACT_COLUMNS])


def facts_as_text(facts: DataFrame) -> DataFrame:
    """Facts with operational JSON as canonical text (keys sorted, compact)."""
    return facts.select(*[F.to_json(c).alias(c) if c == "operational_data" else F.col(c)
                          for c in FACT_COLUMNS])

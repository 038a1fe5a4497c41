"""A star-schema store on plain Parquet folders with all-or-nothing runs.

Layout under one root folder::

    run_log/                      append-only run log (one small file per append)
    runs/<run_id>/client_dim/     a dimension, or the members that a load added to it
    runs/<run_id>/product_dim/
    runs/<run_id>/order_facts/order_month=YYYY-MM/   rewritten months only
    runs/<run_id>/staging/        the run's staged batch
    runs/<run_id>/rejects/        rows set aside under the quarantine policy

A run writes only under its own new folder, so no path that is being read is
ever overwritten.  Appending its ``SUCCESS`` row to the run log is the commit:
that row carries the manifest (which run folder holds each table and fact
month), and readers follow the manifest of the latest committed row.  A run that fails
before that leaves every table as it was; its ``FAILURE`` row persists.
This assumes one writer at a time, as a daily load has.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.schemas import (CLIENT_DIM_SCHEMA, FACT_SCHEMA, PRODUCT_DIM_SCHEMA,
                               RUN_LOG_SCHEMA, STAGED_SCHEMA)

NULL_PART = "__HIVE_DEFAULT_PARTITION__"

MANIFEST_TYPE = RUN_LOG_SCHEMA["manifest"].dataType


def month_part(order_date: str = "order_date"):
    """Fact partition value: the order month as ``yyyy-MM`` (null for no date)."""
    return F.date_format(F.trunc(order_date, "MM"), "yyyy-MM")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system Spark can reach."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


@dataclass
class Run:
    run_id: str
    path: str


class StarStore:
    """Typed dimension, fact and log tables kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/run_log"

    # ---- run log -------------------------------------------------------
    def log(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.log_path)

    def _next_log_id(self) -> int:
        row = self.log().agg(F.max("log_id").alias("m")).collect()[0]
        return int(row["m"] or 0) + 1

    def append_log(self, rows: list[dict], next_id: int | None = None) -> None:
        """Append log rows in one write; ids follow the current maximum (or ``next_id``)."""
        base = self._next_log_id() if next_id is None else next_id
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        records = []
        for i, r in enumerate(rows):
            manifest = r.get("manifest")
            records.append((base + i, r.get("execution_date", now), r["status"],
                            r.get("rows_processed"), r.get("error_message"),
                            r.get("batch_id"), r.get("run_id"), r.get("rows_rejected"),
                            [tuple(e) for e in manifest] if manifest is not None else None,
                            r.get("content")))
        (self.spark.createDataFrame(records, RUN_LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.log_path))

    def append_log_frame(self, rows: DataFrame) -> None:
        """Append log rows computed by Spark (columns of the log but log_id/time)."""
        base = self._next_log_id()
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        out = rows.select(
            (F.lit(base - 1) + F.col("_seq")).cast("bigint").alias("log_id"),
            F.lit(now).cast("timestamp_ntz").alias("execution_date"),
            "status", F.col("rows_processed").cast("bigint"), "error_message", "batch_id",
            "run_id", F.col("rows_rejected").cast("bigint"), F.col("manifest").cast(MANIFEST_TYPE),
            F.lit(None).cast("string").alias("content"))
        out.write.mode("append").parquet(self.log_path)

    def is_loaded(self, batch_id: str, statuses: tuple[str, ...] = ("SUCCESS",),
                  content: str | None = None) -> bool:
        """Whether the log holds an outcome in ``statuses`` for ``batch_id``, and for ``content`` if given."""
        done = self.log().where((F.col("batch_id") == batch_id)
                                & F.upper("status").isin(*statuses))
        if content is not None:
            done = done.where(F.col("content") == content)
        return bool(done.take(1))

    # ---- runs and manifests ---------------------------------------------
    def new_run(self, label: str = "run") -> Run:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        run_id = f"{label}-{stamp}-{uuid.uuid4().hex[:8]}"
        return Run(run_id, f"{self.root}/runs/{run_id}")

    def state(self) -> tuple[list[tuple[str, str, str]], int]:
        """The committed manifest and the next log id, read in one pass over the log."""
        commit = F.when((F.col("status") == "SUCCESS") & F.col("manifest").isNotNull(), F.col("log_id"))
        row = self.log().agg(F.max("log_id").alias("last"),
                             F.max_by("manifest", commit).alias("manifest")).collect()[0]
        entries = [(e["table_name"], e["part"], e["run_id"]) for e in (row["manifest"] or [])]
        return entries, int(row["last"] or 0) + 1

    def manifest(self) -> list[tuple[str, str, str]]:
        """(table_name, part, run_id) of the committed state; tiny metadata."""
        rows = (self.log().where((F.col("status") == "SUCCESS") & F.col("manifest").isNotNull())
                .orderBy(F.col("log_id").desc()).limit(1).select("manifest").collect())
        if not rows:
            return []
        return [(e["table_name"], e["part"], e["run_id"]) for e in rows[0]["manifest"]]

    # ---- readers --------------------------------------------------------
    def _table(self, table: str, schema, manifest=None) -> DataFrame:
        """All parts of a table that isn't cut by month."""
        manifest = manifest if manifest is not None else self.manifest()
        paths = [f"{self.root}/runs/{rid}/{table}" for t, _, rid in manifest if t == table]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def clients(self, manifest=None) -> DataFrame:
        return self._table("client_dim", CLIENT_DIM_SCHEMA, manifest)

    def products(self, manifest=None) -> DataFrame:
        return self._table("product_dim", PRODUCT_DIM_SCHEMA, manifest)

    def fact_parts(self, manifest=None) -> dict[str, str]:
        manifest = self.manifest() if manifest is None else manifest
        return {part: rid for t, part, rid in manifest if t == "order_facts"}

    def facts(self, months: list[str] | None = None, manifest=None) -> DataFrame:
        """Stored facts, reading only the month folders asked for (all by default).

        Month folders are chosen from the manifest, which prunes partitions
        before any file is listed.
        """
        parts = self.fact_parts(manifest)
        wanted = parts if months is None else {m: parts[m] for m in months if m in parts}
        if not wanted:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        paths = [f"{self.root}/runs/{rid}/order_facts/order_month={m}" for m, rid in wanted.items()]
        return self.spark.read.schema(FACT_SCHEMA).parquet(*paths)

    def staging(self, manifest=None) -> DataFrame:
        """The staging table as it was created or last reset: typed, and empty until a load stages rows."""
        return self._table("staging", STAGED_SCHEMA, manifest)

    # ---- writers --------------------------------------------------------
    def create(self) -> Run:
        """Create every table, staging included, typed and without rows; the run log is kept."""
        def empty(schema):
            return self.spark.createDataFrame([], schema)
        return self.seed(empty(CLIENT_DIM_SCHEMA), empty(PRODUCT_DIM_SCHEMA), empty(FACT_SCHEMA), label="create")

    def write_dim(self, run: Run, table: str, dim: DataFrame) -> None:
        dim.write.mode("overwrite").parquet(f"{run.path}/{table}")

    def write_fact_months(self, run: Run, facts: DataFrame) -> None:
        """Write fact rows into month folders of the run (null dates get their own).

        Rows are ranged by month and order first, so a month is written by few
        tasks and gets few files, and a large month is still split.
        """
        (facts.select(*[f.name for f in FACT_SCHEMA.fields])
         .withColumn("order_month", month_part())
         .repartitionByRange("order_month", "order_id")
         .sortWithinPartitions("order_month", "order_id")
         .write.mode("overwrite").partitionBy("order_month")
         .parquet(f"{run.path}/order_facts"))

    def seed(self, clients: DataFrame, products: DataFrame, facts: DataFrame,
             label: str = "init") -> Run:
        """Create or reset the dimension and fact tables; the run log is kept."""
        run = self.new_run(label)
        self.write_dim(run, "client_dim", clients.select(*CLIENT_DIM_SCHEMA.names))
        self.write_dim(run, "product_dim", products.select(*PRODUCT_DIM_SCHEMA.names))
        self.spark.createDataFrame([], STAGED_SCHEMA).write.parquet(f"{run.path}/staging")
        self.write_fact_months(run, facts)
        months = self.spark.read.schema(FACT_SCHEMA).parquet(f"{run.path}/order_facts").select(
            F.coalesce(month_part(), F.lit(NULL_PART)).alias("m")).distinct().collect()
        entries = [(t, "", run.run_id) for t in ("client_dim", "product_dim", "staging")]
        entries += [("order_facts", r["m"], run.run_id) for r in months]
        self.append_log([{"status": "SUCCESS", "run_id": run.run_id, "error_message": None,
                          "batch_id": None, "manifest": entries}])
        return run

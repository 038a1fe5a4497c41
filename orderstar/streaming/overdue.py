"""Alarms for daily export files that don't come by their deadline.

What a desk owes depends on the time, not on its next file.  So every arrival,
of any desk, moves one common clock, and each deadline that the clock passes is
checked for all desks.  A heartbeat moves the clock as well, for nights on
which nothing arrives at all.

Between two micro-batches only a few arrivals of each desk are kept: its first,
its latest, and those of days that aren't due yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderstar.config import apply_session_settings
from orderstar.plans.store import path_exists

DEADLINE = "7 hours"  # after midnight of the export day: the daily export at six, and an hour's grace

ARRIVALS = "source_system string, export_day date, arrived_at timestamp"
ALARMS = "source_system string, export_day date, deadline timestamp, last_arrival timestamp"


def _due_day(at, deadline: str):
    """The first day whose deadline is not before ``at``."""
    moved = at - F.expr(f"INTERVAL {deadline}")
    return F.when(moved == F.date_trunc("day", moved), F.to_date(moved)).otherwise(F.date_add(F.to_date(moved), 1))


def overdue_files(arrivals: DataFrame, deadline: str = DEADLINE, since=None) -> DataFrame:
    """Desks and days without a file by the deadline, for all deadlines up to the latest arrival.

    ``arrivals`` has ``source_system, export_day, arrived_at``.  A desk owes a
    file for every day after that of its first arrival.  Returns
    ``source_system, export_day, deadline, last_arrival``.  With ``since``,
    only later deadlines are looked at.  Rows without a desk only say what time it is.
    """
    desks = arrivals.where("source_system IS NOT NULL")
    # what arrived between two deadlines counts as one, so a desk has one row a day at most
    spans = (desks.groupBy("source_system", _due_day(F.col("arrived_at"), deadline).alias("day"))
             .agg(F.max("arrived_at").alias("arrival"), F.min("arrived_at").alias("first_arrival")))
    on_time = (desks.where(F.col("arrived_at") <= F.col("export_day").cast("timestamp") + F.expr(f"INTERVAL {deadline}"))
               .select("source_system", F.col("export_day").alias("day")).distinct().withColumn("on_time", F.lit(True)))
    # a single row: the last day that is due
    now = arrivals.agg(F.date_sub(_due_day(F.max("arrived_at") + F.expr("INTERVAL 1 microsecond"), deadline), 1).alias("last_due"))
    owed = (spans.groupBy("source_system").agg(F.date_add(F.to_date(F.min("first_arrival")), 1).alias("from"))
            .join(F.broadcast(now), F.col("from") <= F.col("last_due"))
            .select("source_system", F.explode(F.sequence("from", "last_due")).alias("day")).withColumn("owed", F.lit(True)))
    so_far = Window.partitionBy("source_system").orderBy("day")
    days = (owed.join(spans, ["source_system", "day"], "full").join(on_time, ["source_system", "day"], "left")
            .withColumn("last_arrival", F.max("arrival").over(so_far))
            .withColumn("deadline", F.col("day").cast("timestamp") + F.expr(f"INTERVAL {deadline}"))
            .where("owed AND on_time IS NULL"))
    if since is not None:
        days = days.where(F.col("deadline") > F.lit(since))
    return days.select("source_system", F.col("day").alias("export_day"), "deadline", "last_arrival")


def _still_needed(arrivals: DataFrame, deadline: str, clock) -> DataFrame:
    """The arrivals that later alarms depend on."""
    desk = Window.partitionBy("source_system")
    due = F.col("export_day").cast("timestamp") + F.expr(f"INTERVAL {deadline}")
    at = F.col("arrived_at")
    return (arrivals.distinct().withColumn("first", F.min("arrived_at").over(desk)).withColumn("last", F.max("arrived_at").over(desk))
            .where((at == F.col("first")) | (at == F.col("last")) | (due > F.lit(clock)))
            .select("source_system", "export_day", "arrived_at"))


class OverdueAlarms:
    """Alarms raised from a stream of arrivals, kept under the folder ``root`` with what the next ones need.

    ``alarms/epoch=N`` holds the alarms of micro-batch N, ``kept/epoch=N`` the
    arrivals that stay of interest after it.  A repeated micro-batch starts from
    what the one before it kept and replaces its own output, so an alarm is
    raised once, also after a restart.
    """

    def __init__(self, spark: SparkSession, root: str, deadline: str = DEADLINE):
        self.spark, self.root, self.deadline = spark, root.rstrip("/"), deadline

    def _kept(self, epoch: int) -> DataFrame:
        path = f"{self.root}/kept/epoch={epoch}"
        return (self.spark.read.schema(ARRIVALS).parquet(path) if path_exists(self.spark, path)
                else self.spark.createDataFrame([], ARRIVALS))

    def check(self, batch: DataFrame, epoch: int) -> None:
        """Take in the arrivals of micro-batch ``epoch`` and raise what fell due since the one before."""
        kept = self._kept(epoch - 1)
        clock = kept.agg(F.max("arrived_at")).first()[0]
        arrivals = kept.unionByName(batch.select("source_system", "export_day", F.col("arrived_at").cast("timestamp").alias("arrived_at")))
        (overdue_files(arrivals, self.deadline, clock).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.root}/alarms/epoch={epoch}"))
        now = arrivals.agg(F.max("arrived_at")).first()[0]
        if now is not None:
            _still_needed(arrivals, self.deadline, now).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/kept/epoch={epoch}")

    def alarms(self) -> DataFrame:
        """All alarms so far."""
        if not path_exists(self.spark, f"{self.root}/alarms"):
            return self.spark.createDataFrame([], ALARMS)
        return self.spark.read.schema(ALARMS).parquet(f"{self.root}/alarms").drop("epoch")

    def start(self, arrivals: DataFrame, checkpoint: str, every: str | None = None) -> StreamingQuery:
        """Watch a stream of ``arrivals``, in order of arrival.

        Without ``every`` the stream ends with its input.  With it, say
        ``"1 minute"``, it keeps running and looks at the time that often.
        """
        apply_session_settings(self.spark)
        columns = ["source_system", "export_day", F.col("arrived_at").cast("timestamp").alias("arrived_at")]
        arrivals = arrivals.select(*columns)
        if every:
            beats = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
            arrivals = arrivals.unionByName(beats.select(
                F.lit(None).cast("string").alias("source_system"), F.lit(None).cast("date").alias("export_day"),
                F.col("timestamp").alias("arrived_at")))
        writer = arrivals.writeStream.foreachBatch(self.check).option("checkpointLocation", checkpoint)
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


# the same alarms from the whole manifest at once, in DuckDB's dialect
OVERDUE_FILES_SQL = """
WITH arrivals AS (SELECT source_system, export_day, arrived_at FROM export_files WHERE feed = 'daily'),
owed AS (
  SELECT source_system, CAST(unnest(generate_series(min(arrived_at)::DATE + 1, (SELECT max(arrived_at) FROM arrivals)::DATE,
                                                    INTERVAL 1 DAY)) AS DATE) AS export_day
  FROM arrivals GROUP BY source_system)
SELECT source_system, export_day, export_day + INTERVAL 7 HOURS AS deadline,
       (SELECT max(arrived_at) FROM arrivals a
        WHERE a.source_system = o.source_system AND arrived_at <= o.export_day + INTERVAL 7 HOURS) AS last_arrival
FROM owed o
WHERE export_day + INTERVAL 7 HOURS <= (SELECT max(arrived_at) FROM arrivals)
  AND NOT EXISTS (SELECT 1 FROM arrivals a WHERE a.source_system = o.source_system AND a.export_day = o.export_day
                  AND arrived_at <= o.export_day + INTERVAL 7 HOURS)
"""

"""Fixed-size random samples per export file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sampled_audit_rows(staged: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """A uniform sample without replacement of min(k, n) rows from every file.

    Each row gets a seeded pseudo-random priority from a hash of its file and
    line; the k smallest per file form the sample.  The row_number filter is
    planned as a group limit applied before the shuffle, so each task sends at
    most k rows per file however large a file is.
    """
    priority = F.xxhash64(F.lit(seed), "export_file", "line_no")
    w = Window.partitionBy("export_file").orderBy(priority, "line_no")
    return (staged.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r"))

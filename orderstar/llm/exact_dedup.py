"""Exact deduplication: runs of text digests merged up a tree, the surviving id kept at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.common import pack, read_documents, unpacked
from orderstar.sources.tables import materialize

RUNS = 64
FAN_IN = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# the same classes by one plain grouping
DOCUMENT_COPIES_SQL = """
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id, text_sha256, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size
      FROM (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                            'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
            FROM documents)
      WINDOW w AS (PARTITION BY text_sha256))
"""


def merge_runs(runs: DataFrame, levels_from: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Merge digest runs up a tree until one run is left.

    ``runs`` has ``run`` (0 to ``levels_from`` - 1), the digest columns
    ``text_sha256``, ``check`` and ``length``, the surviving ``rank`` and
    ``copies``.  Each round brings ``fan_in`` neighbouring runs together,
    digest by digest, and keeps one entry for each text.  A round is hash
    partitioned by run and digest, so even the last run is spread over the
    whole cluster, and a text that a third of all rows repeat is down to one
    entry per task before anything moves.
    """
    left = levels_from
    while True:
        runs = (runs.groupBy("run", "text_sha256", "check", "length")
                .agg(F.min("rank").alias("rank"), F.sum("copies").alias("copies")))
        if left == 1:
            return runs.drop("run")
        left = -(-left // fan_in)
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in))


def copy_groups(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: which copy of its text stays.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text counts as empty.  Equality is decided by SHA-256, and an entry only
    merges with another whose length and second, independent digest agree.
    ``keep`` says whether the ``smallest`` or the ``largest`` id survives.

    Returns ``id, keep_id, group_size, kept, text_sha256``, the id under its
    own name.  Rows that repeat an id with an equal text are counted as
    copies and are all marked kept when their id is; a null id ranks last.
    An empty table gives an empty result.  Other columns of ``docs`` are not
    looked at.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), _UPPER, _LOWER)
    digests = materialize(
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .select("id", F.sha2("text", 256).alias("text_sha256"), F.xxhash64("text").alias("check"),
                F.octet_length("text").alias("length")), "digests")
    # one sortable rank for either direction; null ids after all others
    rank = F.struct(F.col("id").isNull().alias("missing"),
                    (F.col("id") if keep == "smallest" else F.bitwise_not("id")).alias("order"),
                    F.col("id").alias("id"))
    runs = digests.select(F.pmod(F.xxhash64("id"), F.lit(RUNS)).alias("run"), "text_sha256", "check",
                          "length", rank.alias("rank"), F.lit(1).cast("long").alias("copies"))
    groups = merge_runs(runs).select("text_sha256", "check", "length",
                                     F.col("rank.id").alias("keep_id"), F.col("copies").alias("group_size"))
    return (digests.join(groups, ["text_sha256", "check", "length"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one of the largest id."""
    return copy_groups(read_documents(spark, folder), keep="largest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, the one of the largest id, all columns kept.

    Rows that share id and text are one document, so one of them stays.  Other columns may have any name.
    """
    rows = (copy_groups(docs, keep="largest").groupBy("doc_id", "text_sha256")
            .agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
            .select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_copy"), "kept", "n"))
    marked = pack(docs, "doc_id", "text").withColumn("_sha", F.sha2(F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER), 256))
    same = marked["doc_id"].eqNullSafe(F.col("_id")) & (marked["_sha"] == F.col("_copy"))
    single = marked.join(rows.where("NOT kept OR n > 1"), same, "left_anti")
    repeated = (marked.join(rows.where("kept AND n > 1"), same, "left_semi")
                .dropDuplicates(["doc_id", "_sha"]))
    return single.unionByName(repeated).select(*unpacked(docs, "doc_id", "text"))

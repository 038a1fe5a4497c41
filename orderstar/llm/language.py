"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.config import ship_by_value
from orderstar.llm.common import pack, read_documents, text_slices, unpacked

ORDERS = (2, 3)
BITS = 16                  # n-grams are hashed into 2 ** BITS buckets
TRAIN_PER_LANGUAGE = 3000  # labelled documents learned from, for each language at most
PICK_GROUPS = 64           # groups of a language's documents that are ranked apart first
UNKNOWN = "und"
_STEP = 1 << 20
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one space for anything between them.

    Returns the code points and where each text begins.  A text always begins
    with a space, so none is empty.
    """
    codes = np.frombuffer((" " + " ".join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    table = np.zeros(int(codes.max()) + 1, np.uint32)
    seen = np.flatnonzero(np.bincount(codes))
    table[seen] = [ord(c.lower()[0]) if (c := chr(x)).isalpha() else 32 for x in seen]
    codes = table[codes]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    keep[first[:-1]] = True
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def _grams(codes: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the bucket of the n-gram at every position; 2 ** BITS where it leaves its text."""
    last = first[1:]
    for order in ORDERS:
        mixed = np.zeros(len(codes), np.uint32)
        for k in range(order):
            mixed[:len(codes) - k] += codes[k:] * _FACTORS[k]
        buckets = ((mixed * np.uint32(order * 2 + 0x27D4EB2F)) >> np.uint32(32 - BITS)).astype(np.int64)
        for k in range(1, order):
            buckets[np.maximum(last - k, first[:-1])] = 1 << BITS
        yield buckets


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for piece in text_slices(batches):
        languages = np.array(piece.column("lang").to_pylist(), object)
        texts = np.array(piece.column("text").to_pylist(), object)
        for language in set(languages):
            codes, first = _letters(list(texts[languages == language]))
            total = counts.setdefault(language, np.zeros((1 << BITS) + 1, np.int64))
            for buckets in _grams(codes, first):
                total += np.bincount(buckets, minlength=len(total))
    for language, total in counts.items():
        at = np.flatnonzero(total[:-1])
        yield pa.record_batch({"lang": pa.array([language] * len(at), pa.string()),
                               "bucket": at.astype(np.int32), "n": total[at]})


def train(labelled: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Learn from ``labelled`` (doc_id, text, lang): the languages and their log probabilities.

    Learns from at most ``per_language`` documents of each language, picked by
    a hash of the id, so the sample spreads over the table and does not grow
    with it.  All languages count as equally likely beforehand.  The matrix
    has one row for each bucket and one column for each language.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    picked = labelled.select("doc_id", "lang", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(PICK_GROUPS)).alias("_group"))
    # first within small groups, so that the last choice sees a bounded number of rows of even the commonest language
    for keys in (["lang", "_group"], ["lang"]):
        nearest = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        picked = picked.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= per_language)
    picked = picked.select("doc_id", "lang")
    # bounded by per_language rows for each language
    sample = labelled.join(F.broadcast(picked), ["doc_id", "lang"], "left_semi").select("text", "lang")
    counts = (sample.mapInArrow(_count_grams, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts.column("lang").to_pylist()))
    table = np.full(((1 << BITS) + 1, len(languages)), 0.5)
    column = np.searchsorted(np.array(languages, object), np.array(counts.column("lang").to_pylist(), object))
    table[counts.column("bucket").to_numpy(), column.astype(int)] += counts.column("n").to_numpy()
    table = np.log(table / table[:-1].sum(axis=0))
    table[-1] = 0
    return languages, table.astype(np.float32)


def _best(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: the best language's column, its probability, and whether it has a letter."""
    codes, first = _letters(texts)
    totals = np.zeros((len(texts), table.shape[1]))
    for buckets in _grams(codes, first):
        for lo in range(0, len(buckets), _STEP):
            hi = min(lo + _STEP, len(buckets))
            a, b = np.searchsorted(first, lo, "right") - 1, np.searchsorted(first[:-1], hi)
            cuts = np.maximum(first[a:b], lo) - lo
            totals[a:b] += np.add.reduceat(table[buckets[lo:hi]], cuts, axis=0, dtype=np.float64)
    lettered = np.maximum.reduceat(codes, first[:-1]) > 32
    # every letter stands in sum(ORDERS) n-grams, but is evidence only once
    totals = (totals - totals.max(axis=1, keepdims=True)) / sum(ORDERS)
    return totals.argmax(axis=1), 1 / np.exp(totals).sum(axis=1), lettered


def identify(docs: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``score``; columns of these names are replaced.

    Reads whole texts.  ``lang_pred`` is ``und`` with score 0 for a text that is
    null or has no letter, and for every text when nothing was learned.
    Between equally likely languages the first in code point order wins.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], object)
        for piece in text_slices(batches):
            texts = [t or "" for t in piece.column("text").to_pylist()]
            best, probability, known = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts), bool)
            if languages:
                best, probability, known = _best(texts, shared.value)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(names[np.where(known, best, len(languages))], pa.string()),
                 pa.array(np.where(known, probability, 0.0))], [*piece.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                                                T.StructField("score", T.DoubleType())]))


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_documents(spark, folder)
    found = identify(docs.select("doc_id", "text"), *train(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in a language that the labelled rows among them teach.

    Texts without a letter go, null ones too.  When no row is labelled, every
    text with a letter stays.  Other columns may have any name.
    """
    languages, table = train(docs)
    if not languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = identify(pack(docs, "text"), languages, table).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*unpacked(docs, "text"))


ship_by_value(sys.modules[__name__])

"""Helpers the corpus operators share: reading documents and vectorized text hashing."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.config import ship_by_value
from orderstar.sources.tables import read_table

CHUNK_BYTES = 4 << 20  # text handled at once inside a task; a longer single text is its own chunk

# the characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def worker_memory() -> dict:
    """Values that a Python worker process keeps for its next tasks; each worker has its own."""
    return vars(sys.modules.setdefault("orderstar_worker_memory", ModuleType("orderstar_worker_memory")))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``<folder>/documents.parquet``: doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def pack(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns of ``docs``, and all others inside one column ``row``, where no name can clash."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*rest) if rest else F.lit(0)).alias("row"))


def unpacked(docs: DataFrame, *used: str) -> list[Column]:
    """The columns of ``docs`` again, to be selected from rows that ``pack`` made."""
    return [F.col(c) if c in used else F.col(f"row.`{c}`").alias(c) for c in docs.columns]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every output bit depends on every input bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``limit`` bytes of text at most."""
    for batch in batches:
        offsets = _binary(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null rows are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of several texts: byte positions, 64-bit hashes, and each text's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray   # text i owns words first[i] .. first[i + 1]
    offset: np.ndarray  # byte offset of each text


def words_of(column: pa.Array, separators: np.ndarray = _SPACE) -> Words:
    """Split texts at separators (white space by default) and hash each word, A-Z taken as lower case.

    A word's hash is a polynomial over its bytes, read off running sums, so
    the cost is a few array passes whatever the number of words.
    """
    data, offset = _binary(column)
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offset[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[:1] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1], out=sums[1:])
    powers[1:] = _BASE_INVERSE
    hashes = mix((sums[end] - sums[start]) * np.cumprod(powers)[start])
    return Words(start, end, hashes, np.searchsorted(start, offset), offset)


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and each text's range of them.

    A text shorter than ``width`` words has one shingle of all its words; an
    empty text has none.
    """
    total = len(words.hash)
    count = np.diff(words.first)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    stop = np.repeat(words.first[1:], runs)
    padded = np.concatenate([words.hash, np.zeros(width, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = at + k < stop
        out = out * np.uint64(_BASE) + np.where(inside, padded[np.minimum(at + k, total)], np.uint64(0))
    return mix(out), first


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of equal ``key`` from batches sorted by it; groups may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(lo, hi - lo))
            if hi < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


ship_by_value(sys.modules[__name__])

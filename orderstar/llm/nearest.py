"""Exact nearest binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments, each with an index of its own.  A
search looks up segments within radius 0, then 1, 2 and so on.  After radius r
every code within distance 4 r + 3 has turned up in some segment, so the
search ends as soon as the k-th best verified distance is that small.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.config import ship_by_value
from orderstar.llm.common import sorted_groups
from orderstar.sources.tables import read_table

NEIGHBOURS = 10
SEGMENTS, SEGMENT_BITS = 4, 16
CHUNK_ROWS = 1 << 18  # codes indexed together in one task
_TOGETHER = 1 << 20   # candidates verified at once
_POPCOUNT = np.bitwise_count(np.arange(1 << SEGMENT_BITS, dtype=np.uint32))


def _segment(codes: np.ndarray, s: int) -> np.ndarray:
    return (codes >> np.uint64(s * SEGMENT_BITS) & np.uint64(0xFFFF)).astype(np.int64)


class CodeIndex:
    """Codes of one chunk, with the rows of each segment value side by side."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        order = np.lexsort((ids, codes))
        ids, codes = ids[order], codes[order]
        # of equal codes only the k smallest ids can be among anyone's k nearest
        begins = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        rank = np.arange(len(codes)) - np.repeat(begins, np.diff(np.append(begins, len(codes))))
        self.ids, self.codes, self.k = ids[rank < k], codes[rank < k], k
        self.rows, self.begin = [], []
        for s in range(SEGMENTS):
            values = _segment(self.codes, s)
            self.rows.append(np.argsort(values, kind="stable"))
            self.begin.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << SEGMENT_BITS))]))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k nearest of each query: query number, id and distance, nearest first, smaller ids before larger."""
        open_, found = np.arange(len(queries)), np.zeros((3, 0), np.int64)
        done = [found]
        for radius in range(SEGMENT_BITS + 1):
            masks = np.flatnonzero(_POPCOUNT == radius)
            # once a radius means more look-ups than there are codes, all codes are compared
            everything = SEGMENTS * len(masks) >= len(self.codes)
            found = self._best(np.hstack([found[:, :0] if everything else found,
                                          *self._visit(queries, open_, radius, masks, everything)]))
            count = np.bincount(found[0], minlength=len(queries))
            furthest = np.zeros(len(queries), np.int64)
            np.maximum.at(furthest, found[0], found[2])
            covered = everything | ((count >= self.k) & (furthest <= SEGMENTS * (radius + 1) - 1))
            done.append(found[:, covered[found[0]]])
            found, open_ = found[:, ~covered[found[0]]], open_[~covered[open_]]
            if not len(open_):
                break
        return self._best(np.hstack(done))

    def _visit(self, queries, open_, radius, masks, everything) -> Iterator[np.ndarray]:
        """Verified candidates that this radius turns up first, best k of each query."""
        if everything:
            step = max(1, _TOGETHER // len(self.codes))
            for lo in range(0, len(open_), step):
                part = open_[lo:lo + step]
                yield self._verified(queries, np.repeat(part, len(self.codes)),
                                     np.tile(np.arange(len(self.codes)), len(part)))
            return
        for s in range(SEGMENTS):
            values = _segment(queries[open_], s)[:, None] ^ masks
            begin, count = self.begin[s][values], self.begin[s][values + 1] - self.begin[s][values]
            total = np.cumsum(count.sum(axis=1))
            lo = 0
            while lo < len(open_):
                hi = max(lo + 1, int(np.searchsorted(total, (total[lo - 1] if lo else 0) + _TOGETHER, "right")))
                n, first = count[lo:hi].ravel(), begin[lo:hi].ravel()
                row = self.rows[s][np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
                query = np.repeat(np.repeat(open_[lo:hi], len(masks)), n)
                # seen before if an earlier segment is within this radius, or a later one within the last
                apart = self.codes[row] ^ queries[query]
                new = np.ones(len(row), bool)
                for other in range(SEGMENTS):
                    if other != s:
                        new &= _POPCOUNT[_segment(apart, other)] >= radius + (other < s)
                yield self._verified(queries, query[new], row[new])
                lo = hi

    def _verified(self, queries, query, row) -> np.ndarray:
        distance = np.bitwise_count(self.codes[row] ^ queries[query]).astype(np.int64)
        return self._best(np.stack([query, self.ids[row], distance]))

    def _best(self, found: np.ndarray) -> np.ndarray:
        found = found[:, np.lexsort((found[1], found[2], found[0]))]
        begins = np.searchsorted(found[0], found[0])
        return found[:, np.arange(found.shape[1]) - begins < self.k]


def sign_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors to ``id, code``: 64 bits, set where the vector's first 64 numbers are positive.

    Missing numbers count as not positive.  A null vector or id gives no row.
    """
    bit = F.transform(F.slice(vector_col, 1, 64), lambda x, i: F.when(x > 0, F.call_function(
        "shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    code = F.aggregate(bit, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return (vectors.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("bigint").alias("id"), code.alias("code")))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest ``codes`` of every row of ``queries``, both ``id, code``.

    Returns ``query_id, rank, id, distance``, exact, smaller ids first among
    equally near ones.  A query that is itself among the codes finds itself.
    With fewer than ``k`` codes all are returned.  Repeated rows count as
    several codes; a repeated query id is one query, with its first code.

    The codes are dealt out in chunks; every chunk is indexed once and
    searched for all queries, which stream past it.  Only ``k`` results for
    each query and chunk are passed on.
    """
    spark = codes.sparkSession
    chunks = max(spark.sparkContext.defaultParallelism, math.ceil(codes.count() / CHUNK_ROWS))
    queries = queries.groupBy("id").agg(F.min("code").alias("code"))
    dealt = (codes.select(F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk"), F.lit(0).alias("asks"), "id", "code")
             .union(queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))),
                                   F.lit(1), "id", "code"))
             .repartition(chunks, "chunk").sortWithinPartitions("chunk", "asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, chunk = None, None
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for part in sorted_groups(iter([batch.append_column("part", pa.array(
                    batch.column("chunk").to_numpy() * 2 + batch.column("asks").to_numpy()))]), "part"):
                part = part.combine_chunks().to_batches()[0]
                if part.column("chunk")[0].as_py() != chunk:
                    chunk, held, index = part.column("chunk")[0].as_py(), [], None
                if not part.column("asks")[0].as_py():
                    held.append(part)
                    continue
                if not held:
                    continue
                if index is None:
                    rows = pa.Table.from_batches(held)
                    index = CodeIndex(rows.column("id").to_numpy(), rows.column("code").to_numpy().view(np.uint64), k)
                asked = part.column("code").to_numpy().view(np.uint64)
                for lo in range(0, len(asked), 256):
                    query, found, distance = index.search(asked[lo:lo + 256])
                    yield pa.record_batch({"query_id": part.column("id").to_numpy()[lo:lo + 256][query], "id": found,
                                           "distance": distance.astype(np.int32)})

    nearest = Window.partitionBy("query_id").orderBy("distance", "id")
    return (dealt.mapInArrow(search, "query_id bigint, id bigint, distance int")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest codes of every vector whose id is a multiple of 100, among all vectors."""
    codes = sign_codes(read_table(spark, folder, "embeddings"))
    return nearest_codes(codes, codes.where("id % 100 = 0"))


ship_by_value(sys.modules[__name__])

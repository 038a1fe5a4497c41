"""N-gram Jaccard join by chosen paths.

Texts are sets of word shingles.  One run walks every set down a random tree:
a node picks one of the set's min-hashed tokens, now and then two, and the set
follows what it picked.  Two sets pick the same token with a probability equal to their
similarity, so similar sets meet at the leaves and others part on the way.
Sets that share a leaf are compared in full.  Runs repeat until a pair at the
threshold is found with the wanted probability.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.config import ship_by_value
from orderstar.llm.common import mix, read_documents, shingles_of, sorted_groups, text_slices, words_of
from orderstar.operators.identity import connected_components
from orderstar.sources.tables import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995
SKETCH = 128         # min-hashed tokens a set is walked by
SECOND_BRANCH = 0.25  # how often a node picks a second token
BLOCK = 400          # sets compared at once; a larger leaf is compared block by block


def plan_runs(n_sets: int, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[int, int]:
    """Depth of the trees and number of runs.

    Each level keeps about a twentieth of the unrelated pairs, so the depth
    grows with the logarithm of the number of sets and leaves stay small.
    """
    depth = max(2, math.ceil(math.log(max(n_sets, 2)) / math.log(20)))
    meet = 1.0
    for _ in range(depth):
        meet = 1 - (1 - threshold * meet) * (1 - SECOND_BRANCH * threshold * meet)
    return depth, 1 if meet >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _sketch(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest of a set's tokens under each of SKETCH hash functions, one row for each set."""
    factors = mix(np.arange(1, 2 * SKETCH + 1)).astype(np.uint32)
    out = np.empty((SKETCH, len(first) - 1), np.uint32)
    for i in range(SKETCH):
        out[i] = np.minimum.reduceat(tokens * (factors[i] | np.uint32(1)) + factors[SKETCH + i], first[:-1])
    return out.T


def _leaves(sketch: np.ndarray, depth: int, runs: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk every set down the trees; which set reached a leaf, and the leaf."""
    owner = np.tile(np.arange(len(sketch)), runs)
    node = np.repeat(mix(np.arange(1, runs + 1)), len(sketch))
    for _ in range(depth):
        draw = mix(node + np.uint64(1))
        second = (draw >> np.uint64(11)).astype(np.float64) < SECOND_BRANCH * 2.0 ** 53
        owner, node = np.concatenate([owner, owner[second]]), np.concatenate([node, mix(node[second])])
        chosen = (mix(node + np.uint64(2)) % np.uint64(SKETCH)).astype(np.int64)
        node = mix(node ^ (sketch[owner, chosen].astype(np.uint64) << np.uint64(8) | chosen.astype(np.uint64)))
    return owner, node


def _walk(depth: int, runs: int, width: int):
    """Arrow step from texts to their sets, digests and leaves."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, limit=1 << 21):
            words = words_of(piece.column("text"))
            shingles, first = shingles_of(words, width)
            text_of = np.repeat(np.arange(piece.num_rows), np.diff(first))
            # the set itself: each shingle once, as 32 bits, sorted within its text
            order = np.unique(text_of.astype(np.uint64) << np.uint64(32) | shingles >> np.uint64(32))
            tokens, owner = order.astype(np.uint32), (order >> np.uint64(32)).astype(np.int64)
            sizes = np.bincount(owner, minlength=piece.num_rows)
            filled = np.flatnonzero(sizes)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            leaves: list = [[]] * piece.num_rows
            if len(filled):
                who, node = _leaves(_sketch(tokens, np.append(bounds[filled], bounds[-1])), depth, runs)
                by = np.argsort(who, kind="stable")
                cuts = np.searchsorted(who[by], np.arange(1, len(filled)))
                for at, own in zip(filled, np.split(node[by].view(np.int64), cuts)):
                    leaves[at] = np.unique(own)
            # texts of the same words in the same order are copies: two digests over the word hashes
            place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))
            digest = [np.zeros(piece.num_rows, np.uint64), np.zeros(piece.num_rows, np.uint64)]
            some = np.flatnonzero(np.diff(words.first))
            if len(some):
                for k in (0, 1):
                    digest[k][some] = np.add.reduceat(
                        mix(words.hash + mix(place * 2 + k)), words.first[:-1][some])
            raw = tokens.tobytes()
            yield pa.record_batch({
                "doc_id": piece.column("doc_id"),
                "digest": pa.array([a.tobytes() + b.tobytes() for a, b in zip(*digest)], pa.binary()),
                "leaves": pa.array(leaves, pa.list_(pa.int64())),
                "tokens": pa.array([raw[4 * a:4 * b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})
    return step


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    n = len(sets)
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner, total, width = owner[shared], np.zeros((n, n), np.float32), max(1, (4 << 20) // n)
    for lo in range(0, int(column.max(initial=-1)) + 1, width):
        here = (column >= lo) & (column < lo + width)
        table = np.zeros((n, width), np.float32)
        table[owner[here], column[here] - lo] = 1
        total += table @ table.T
    return total


def _compare(threshold: float):
    """Arrow step over cells of sets that share a leaf: who is linked, how often, and to which group."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, "cell"):
            if cell.num_rows < 2:
                continue
            ids, block = cell.column("doc_id").to_numpy(), cell.column("block").to_numpy()
            leaf, copies = cell.column("leaf")[0].as_py(), cell.column("copies").to_numpy()
            sets = [np.frombuffer(x, np.uint32) for x in cell.column("tokens").to_pylist()]
            # in a cell of two blocks only pairs across them count; the others have a cell of their own
            one_block = cell.column("other")[0].as_py() == block[0]
            open_pairs = ~np.eye(len(ids), dtype=bool) if one_block else block[:, None] != block
            # a pair that also shares a smaller leaf is compared there
            members: dict[int, list[int]] = {}
            for i, shared in enumerate(cell.column("shared").to_pylist()):
                for other in shared:
                    if other < leaf:
                        members.setdefault(other, []).append(i)
            for group in members.values():
                if len(group) > 1:
                    open_pairs[np.ix_(group, group)] = False
            if not open_pairs.any():
                continue
            size = np.array([len(s) for s in sets])
            both = _overlaps(sets)
            # the small allowance is for rounding, as 0.8 has no exact binary form
            linked = open_pairs & (both >= threshold * (size[:, None] + size - both) - 1e-6)
            group, last = np.arange(len(ids)), None
            while last is None or (group != last).any():
                last = group
                group = np.minimum(group, np.where(linked, group, len(ids)).min(axis=1))
            found = np.flatnonzero(linked.any(axis=1))
            yield pa.record_batch({"doc_id": ids[found], "group_id": ids[group[found]],
                                   "links": (linked[found] * copies).sum(axis=1).astype(np.int64)})
    return step


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS,
                  recall: float = RECALL) -> DataFrame:
    """``docs`` (doc_id, text) to ``doc_id, class_id, links``, one row for each row.

    ``links`` counts the other rows whose shingle sets have a Jaccard
    similarity of ``threshold`` or more, copies included.  Rows joined by a
    chain of links share ``class_id``, the smallest id among them.  Links are
    verified on the full sets; a link at the threshold is found with
    probability ``recall``, a closer one with more.

    Words are split at white space, A-Z taken as lower case.  A text shorter
    than ``width`` words is one shingle.  Null and empty texts have no shingle
    and no link, and are classes of their own.  Copies are compared once, as a
    class, so any number of them costs one comparison.  Rows without an id are
    left out.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = materialize(docs.mapInArrow(
        _walk(*plan_runs(docs.count(), threshold, recall), width),
        "doc_id bigint, digest binary, leaves array<bigint>, tokens binary"), "shingle-sets")
    classes = materialize(
        sets.where("length(tokens) > 0").groupBy("digest")
        .agg(F.min(F.struct("doc_id", "leaves")).alias("first"), F.count("*").alias("copies"))
        .select("digest", F.col("first.doc_id").alias("doc_id"), "copies", "first.leaves"), "text-classes")

    visits = classes.select("doc_id", F.explode("leaves").alias("leaf"))
    leaves = (visits.groupBy("leaf").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who"),
                                         F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("who2"))
              .where("n > 1")
              # leaves reached by the same sets would repeat the same comparisons
              .groupBy("n", "who", "who2").agg(F.min("leaf").alias("leaf")).select("leaf", "n"))
    meetings = (visits.join(leaves, "leaf").groupBy("doc_id")
                .agg(F.array_sort(F.collect_list(F.struct("leaf", "n"))).alias("met")))
    compared = (meetings.join(classes.select("doc_id", "copies"), "doc_id")
                .join(sets.select("doc_id", "tokens").dropDuplicates(["doc_id"]), "doc_id"))
    cells = (compared.select("doc_id", "copies", "tokens", F.col("met.leaf").alias("shared"), F.inline("met"))
             .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
             .withColumn("block", F.pmod(F.xxhash64("doc_id", "leaf"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("cell", F.xxhash64("leaf", F.least("block", "other"), F.greatest("block", "other")))
             .select("cell", "leaf", "block", "other", "doc_id", "copies", "shared", "tokens")
             .repartition("cell").sortWithinPartitions("cell"))
    links = materialize(cells.mapInArrow(_compare(threshold), "doc_id bigint, group_id bigint, links bigint"), "links")

    edges = links.select(F.col("doc_id").alias("node"), F.col("group_id").alias("key")).union(
        links.select(F.col("group_id").alias("node"), F.col("group_id").alias("key")))
    groups = connected_components(edges).withColumnRenamed("node", "doc_id")
    found = (classes.join(links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left")
             .join(groups, "doc_id", "left")
             .select("digest", F.coalesce("component", "doc_id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (sets.select("doc_id", F.when(F.length("tokens") > 0, F.col("digest")).alias("digest"))
            .join(found, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return similar_texts(read_documents(spark, folder))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id from each class of near copies, all columns kept.

    Rows without an id stay, since nothing names them in a class.
    """
    gone = similar_texts(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


ship_by_value(sys.modules[__name__])

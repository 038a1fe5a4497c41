"""A Merkle manifest of a dataset: one digest for all of it, and a witness for every row.

The rows of a source are the leaves of a tree, in the order of their ids, and
the sources' roots are the leaves of the last tree.  Nodes are appended from
left to right.  A subtree stays open until its run is full; when it closes,
the witnesses of everything below it grow by their siblings.

Trees are cut at aligned blocks, which are built side by side.  The roots of
the blocks are appended to the next, much smaller table of nodes in the same
way, and their witnesses are handed down again.
"""

from __future__ import annotations

import hashlib
import sys

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.config import ship_by_value
from orderstar.llm.common import read_documents
from orderstar.sources.tables import materialize

FAN_OUT = 16
BLOCK_LEVELS = 3                     # levels built together in one block
BLOCK = FAN_OUT ** BLOCK_LEVELS      # nodes of a block
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
WITNESS = "array<struct<left: string, right: string>>"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_digest(*columns):
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: str, witness: str = "witness"):
    """The root that a leaf and its witness lead to; equal to the manifest's root if nothing changed."""
    return F.aggregate(witness, F.col(leaf), lambda node, w: F.sha2(F.concat(w["left"], node, w["right"]), 256))


class OpenTree:
    """A tree that grows to the right: ``append`` nodes, then ``close`` it."""

    def __init__(self, levels: int):
        self.runs: list[list[tuple[str, list]]] = [[] for _ in range(levels + 1)]

    def append(self, node: str, witnesses: list[list[tuple[str, str]]], level: int = 0) -> None:
        """Add a node with the unfinished witnesses of the leaves below it."""
        self.runs[level].append((node, witnesses))
        if len(self.runs[level]) == FAN_OUT and level + 1 < len(self.runs):
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        nodes = [node for node, _ in run]
        for i, (_, witnesses) in enumerate(run):
            if witnesses:
                siblings = "".join(nodes[:i]), "".join(nodes[i + 1:])
                for witness in witnesses:
                    witness.append(siblings)
        self.append(hashlib.sha256("".join(nodes).encode()).hexdigest(), [w for _, below in run for w in below], level + 1)

    def close(self) -> str:
        """Complete the runs that are still open, and return the root."""
        for level in range(len(self.runs) - 1):
            if self.runs[level]:
                self._complete(level)
        return self.runs[-1][0][0]


def _levels(size: int) -> int:
    """Levels a block of a tree with ``size`` nodes has: as many as reach a single node, or all of a block."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def _block_root(block: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    size = block.column("size")[0].as_py()
    tree = OpenTree(_levels(size))
    for node in block.column("node").to_pylist():
        tree.append(node, [])
    place = block.column("position")[0].as_py() // BLOCK
    return pa.table({"tree": block.column("tree").slice(0, 1), "position": [place], "size": [-(-size // BLOCK)],
                     "node": [tree.close()]})


def _add_witnesses(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("position")
    tree = OpenTree(_levels(nodes.column("size")[0].as_py()))
    witnesses = [[] for _ in range(len(nodes))]
    for node, witness in zip(nodes.column("node").to_pylist(), witnesses):
        tree.append(node, [witness])
    tree.close()
    higher = [(w["left"], w["right"]) for w in above.column("witness")[0].as_py()]
    pairs = [pair for witness in witnesses for pair in witness + higher]
    ends = [0]
    for witness in witnesses:
        ends.append(ends[-1] + len(witness) + len(higher))
    sides = pa.StructArray.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["left", "right"])
    nodes = nodes.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sides))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above.column(name)[0].as_py()] * len(nodes), pa.string()))
    return nodes


def _numbered(nodes: DataFrame, by: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree``, in the order of ``by``, and the tree's ``size``.

    Rows are cut into ranges first, so that even a tree that holds most rows is numbered by many tasks.
    """
    order = ["tree", *by]
    ranges = materialize(nodes.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order, "row")
                         .withColumn("range", F.spark_partition_id()), "ranges")
    every = Window.partitionBy("tree")
    counts = (ranges.groupBy("tree", "range").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(every.orderBy("range")) - F.col("n"))
              .withColumn("size", F.sum("n").over(every))
              .select(F.col("tree").alias("of_tree"), F.col("range").alias("of_range"), "before", "size"))
    inside = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*by, "row"))
    return (ranges.withColumn("inside", inside - 1)
            .join(counts, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("range") == F.col("of_range")))
            .withColumn("position", F.col("before") + F.col("inside"))
            .drop("row", "range", "inside", "before", "of_tree", "of_range"))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The node tables of all trees from the given nodes up to one root for each tree."""
    tables = [materialize(nodes, "nodes")]
    while (tables[-1].agg(F.max("size")).first()[0] or 1) > 1:
        roots = (tables[-1].select("tree", "position", "size", "node")
                 .groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
                 .applyInArrow(_block_root, tables[-1].select("tree", "position", "size", "node").schema))
        tables.append(materialize(roots, "nodes"))
    return tables


def _hand_down(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes of ``tables`` with their witnesses, given those of the highest (``above``)."""
    for nodes in reversed(tables[:-1]):
        schema = T.StructType([*nodes.schema.fields, *T._parse_datatype_string(
            f"witness {WITNESS}, subroot string, root string").fields])
        above = (nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
                 .cogroup(above.select("tree", "position", "witness", "subroot", "root").groupBy("tree", "position"))
                 .applyInArrow(_add_witnesses, schema))
    return above


def with_witnesses(leaves: DataFrame, source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """``leaves``, which have a ``leaf`` digest, with ``subroot``, ``root`` and ``witness``.

    ``subroot`` belongs to the row's source, ``root`` to the whole dataset.
    ``witness`` has the siblings of the leaf level by level, left and right of
    it; ``fold`` turns a leaf and its witness into the root again.

    A null source is a source of its own and comes first, as do null ids
    within a source.  Rows that share an id are ordered by their digest.
    Columns named like the added ones are replaced; all others are kept.  An
    empty table gives an empty result.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    # texts are hashed once: the ranges below read the leaves twice
    rows = materialize(leaves.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("kept")), "leaves").select(
        "kept", F.col(f"kept.`{source_col}`").alias("tree"), F.col("kept.leaf").alias("node"),
        F.col(f"kept.`{id_col}`").alias("id"))
    subtrees = _grow(_numbered(rows, ["id", "node"]))
    sources = subtrees[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "node")
    forest = _grow(_numbered(sources, ["source"]))
    top = forest[-1].select("tree", "position", F.expr(f"CAST(array() AS {WITNESS})").alias("witness"),
                            F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    if len(forest) > 1:
        top = _hand_down(forest, top).select("source", "witness", F.col("node").alias("subroot"), "root")
    else:
        top = forest[0].select("source", F.expr(f"CAST(array() AS {WITNESS})").alias("witness"),
                               F.col("node").alias("subroot"), F.col("node").alias("root"))
    top = top.select(F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("position"), "witness", "subroot", "root")
    if len(subtrees) == 1:  # every source has a single row
        found = subtrees[0].drop("size").join(top.withColumnRenamed("tree", "of"), F.col("tree").eqNullSafe(F.col("of")))
    else:
        found = _hand_down(subtrees, top)
    return found.select("kept.*", "subroot", "root", "witness")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest, and whether its witness still leads to the root.

    One document in five is checked with its text lower-cased (A-Z), as if someone had changed it.
    """
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", _UPPER, _LOWER)).otherwise(F.col("text"))
    leaves = read_documents(spark, folder).select(
        "doc_id", "source", leaf_digest(*LEAF_COLUMNS).alias("leaf"),
        leaf_digest(*[changed if c == "text" else c for c in LEAF_COLUMNS]).alias("claimed"))
    siblings = F.array_join(F.transform("witness", lambda w: F.concat(w["left"], w["right"])), "")
    return (with_witnesses(leaves)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    fold("claimed").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


ship_by_value(sys.modules[__name__])

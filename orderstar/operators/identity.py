"""Client identity: name normalization, spelling variants and id clusters."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.config import ship_by_value
from orderstar.schemas import CLIENT_PLACEHOLDER
from orderstar.sources.tables import materialize


def _normalize_text(s: str | None) -> str | None:
    if s is None:
        return None
    folded = unicodedata.normalize("NFKC", s).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """NFKC, case-folded, trimmed, white-space runs (no-break space too) made one space.

    Spark has no built-in Unicode normalization, so this small helper runs on
    Arrow batches.
    """
    return names.map(_normalize_text, na_action="ignore")


IGNORED_NAMES = [_normalize_text(CLIENT_PLACEHOLDER), ""]


def client_names(dim: DataFrame, staged: DataFrame) -> DataFrame:
    """(client_id, raw name) from the dimension and from staged rows (ids may be null)."""
    return (dim.select("client_id", F.col("client_name").alias("raw"))
            .unionByName(staged.where(F.col("client_name").isNotNull())
                         .select("client_id", F.col("client_name").alias("raw")))
            .distinct())


def _with_norm(names: DataFrame) -> DataFrame:
    # normalize each distinct spelling once
    spellings = names.select("raw").distinct().withColumn("norm", normalize_name("raw"))
    return (names.join(spellings, "raw")
            .where(F.col("norm").isNotNull() & ~F.col("norm").isin(IGNORED_NAMES)))


def client_name_variants(dim: DataFrame, staged: DataFrame) -> DataFrame:
    named = _with_norm(client_names(dim, staged))
    return (named.groupBy(F.col("norm").alias("normalized_name"))
            .agg(F.array_sort(F.collect_set("raw")).alias("variants"),
                 F.count_distinct("client_id").alias("n_ids"))
            .where(F.size("variants") >= 2))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for a bipartite node-key membership table ``edges(node, key)``.

    Label propagation to a fixed point: every key takes the smallest label of
    its nodes, every node the smallest label of its keys, and then the label
    of its label (pointer jumping, which halves long chains each round).
    Labels only shrink, so the loop ends, with each component labelled by its
    smallest node; there is no round limit that could stop it early.

    Each round is written to the work folder, so a lost executor costs a
    re-read.  The jump then joins two stored columns, which lets Spark split
    the label that most nodes of a large component share.  Rows without a node
    or a key link nothing and are left out.
    """
    edges = materialize(edges.select("node", "key").dropna().distinct(), "component-edges")
    labels = edges.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel"))
        proposed = edges.join(key_min, "key").groupBy("node").agg(F.min("klabel").alias("next"))
        stepped = materialize(labels.join(proposed, "node"), "component-labels")
        if not stepped.where("next < label").take(1):
            return stepped.select("node", F.col("next").alias("component"))
        jumps = stepped.select(F.col("node").alias("_via"), F.col("next").alias("_jump"))
        labels = stepped.join(jumps, stepped["next"] == jumps["_via"]).select("node", F.col("_jump").alias("label"))


def client_identity_resolution(dim: DataFrame, staged: DataFrame) -> DataFrame:
    """Clusters of client ids linked by a shared normalized name or the same trimmed, upper-cased id."""
    nodes = (dim.select("client_id").unionByName(
        staged.where(F.col("client_id").isNotNull()).select("client_id")).distinct())
    named = _with_norm(client_names(dim, staged).where(F.col("client_id").isNotNull()))
    by_name = named.select(F.col("client_id").alias("node"), F.concat(F.lit("n:"), "norm").alias("key"))
    trimmed = F.upper(F.regexp_replace("client_id", "^\\s+|\\s+$", ""))
    by_id = nodes.select(F.col("client_id").alias("node"), F.concat(F.lit("i:"), trimmed).alias("key"))
    comp = connected_components(by_name.unionByName(by_id))
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("client_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))


def merged_client_keys(dim: DataFrame, clusters: DataFrame) -> DataFrame:
    """(client_key, kept_key) of every stored client that gives way to another of its cluster.

    The smallest key of a cluster stays, so merging again changes nothing.
    """
    members = dim.select("client_key", "client_id").join(clusters.select("client_id", "cluster_id"), "client_id")
    kept = members.groupBy("cluster_id").agg(F.min("client_key").alias("kept_key"))
    return (members.join(kept, "cluster_id").where("client_key <> kept_key")
            .select("client_key", "kept_key"))


ship_by_value(sys.modules[__name__])

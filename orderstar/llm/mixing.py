"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source is cut into blocks of documents by a keyed permutation.  The
weights fix how many blocks each source owes the mix.  A binary tree then
deals those exact quotas out to the output shards: a node that must fill half
of its room draws how many blocks of each source go left, as if it pulled them
from an urn without putting any back.  Each shard takes its own stretch of a
source's permuted blocks, so no two shards share a draw, and orders its
documents by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.common import WORD_PATTERN, pack, read_documents, unpacked
from orderstar.sources.tables import materialize

WEIGHTS = (5, 2, 1)        # repeated over the sources in code point order
MAX_REPEATS = 3            # no document is used more often than this
BLOCKS_PER_SOURCE = 4096   # at most; small sources have a block for every BLOCK_WORDS
BLOCK_WORDS = 5000
SHARDS = 64


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row for each source: its number, size and target in words.

    The targets share the total size by weight.  One that would exceed
    ``max_repeats`` times its source's size stops there, and the others share
    the excess by weight.  That is the water level at which the targets
    ``min(limit, weight * level)`` sum to the total.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("number") % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * max_repeats))
    total = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(total) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sources.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("limit") / F.col("weight"),
                                              F.struct(F.row_number().over(by_limit).alias("at"), "level")))
                        .over(total)["level"])
            .select("number", "source", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def deal_quotas(quotas: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Split block quotas among shards: ``number, blocks`` in, ``number, shard, start, stop`` out.

    ``start`` to ``stop`` is the stretch of the source's blocks the shard
    takes.  ``shards`` is a power of two.  Every level halves each node; the
    sum over shards is always the quota itself.
    """
    if shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    nodes = quotas.groupBy().agg(F.array_sort(F.collect_list(F.struct("number", "blocks"))).alias("quotas"))
    nodes = nodes.withColumn("node", F.lit(1).cast("long"))
    # how many of a source's blocks go left: each block in turn takes one of the places left with
    # probability places / blocks not yet dealt
    left = f"""
        aggregate(quotas,
          named_struct('open', aggregate(quotas, 0L, (n, q) -> n + q.blocks),
                       'room', aggregate(quotas, 0L, (n, q) -> n + q.blocks) DIV 2,
                       'left', CAST(array() AS ARRAY<BIGINT>)),
          (node_state, q) -> aggregate(
            IF(q.blocks = 0, CAST(array() AS ARRAY<BIGINT>), sequence(1L, q.blocks)),
            named_struct('open', node_state.open, 'room', node_state.room, 'n', 0L),
            (urn, i) -> IF(pmod(xxhash64({int(seed)}, node, q.number, i), 1073741824L) / 1073741824D
                             < urn.room / urn.open,
                           named_struct('open', urn.open - 1L, 'room', urn.room - 1L, 'n', urn.n + 1L),
                           named_struct('open', urn.open - 1L, 'room', urn.room, 'n', urn.n)),
            urn -> named_struct('open', urn.open, 'room', urn.room,
                                'left', array_append(node_state.left, urn.n))),
          node_state -> node_state.left)"""
    for _ in range(shards.bit_length() - 1):
        nodes = (nodes.withColumn("left", F.expr(left))
                 .select(F.explode(F.expr("""array(
                     named_struct('node', node * 2L, 'quotas', transform(quotas, (q, i) ->
                         named_struct('number', q.number, 'blocks', left[i]))),
                     named_struct('node', node * 2L + 1L, 'quotas', transform(quotas, (q, i) ->
                         named_struct('number', q.number, 'blocks', q.blocks - left[i]))))""")).alias("child"))
                 .select("child.node", "child.quotas"))
    dealt = nodes.select((F.col("node") - shards).alias("shard"), F.inline("quotas"))
    stop = F.sum("blocks").over(Window.partitionBy("number").orderBy("shard"))
    return dealt.select("number", "shard", (stop - F.col("blocks")).alias("start"), stop.alias("stop"))


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS,
                shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, source): what the mix takes of it.

    Returns ``doc_id, size, source_size, target, taken, draws``.  Sizes are
    words; ``target`` belongs to the source.  ``taken`` counts repeats, and
    ``draws`` lists each use: its shard, its repeat and its words.  The last
    document drawn of a source is cut where the target is reached, so a source
    meets its target to the word.  The same rows and seed give the same mix.

    Null and empty texts have size 0 and are never drawn.  Null is a source of
    its own, numbered last.  Repeated rows are drawn like different documents.
    An empty table gives an empty result.
    """
    sizes = materialize(
        docs.select("doc_id", "source", F.xxhash64(F.lit(seed), "doc_id").alias("order"),
                    F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes")
    targets = (source_targets(sizes, weights, max_repeats)
               .withColumn("blocks", F.least(F.lit(BLOCKS_PER_SOURCE),
                                             F.ceil(F.col("source_size") / BLOCK_WORDS)).cast("long"))
               # the source is used in full so many times, and then its first words once more
               .withColumn("full", F.floor(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0))))
               .withColumn("rest", F.round("target").cast("long") - F.col("full") * F.col("source_size")))
    targets = materialize(targets, "mix-targets")
    placed = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
              .select("doc_id", "order", "size", "number", "source_size", "target", "full", "rest",
                      F.pmod("order", F.greatest("blocks", F.lit(1))).alias("block")))

    turn = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "number", "block"), "block")
    blocks = (placed.groupBy("number", "block")
              .agg(F.sum("size").alias("words"), F.first("full").alias("full"), F.first("rest").alias("rest"))
              .withColumn("turn", F.row_number().over(turn) - 1)
              .withColumn("start", F.sum("words").over(turn) - F.col("words"))
              .withColumn("uses", F.col("full") + (F.col("start") < F.col("rest")).cast("long")))
    blocks = materialize(blocks, "mix-blocks")
    quotas = blocks.groupBy("number").agg(F.sum("uses").alias("blocks"), F.count("*").alias("per_round"))
    stretches = (deal_quotas(quotas.select("number", "blocks"), shards, seed)
                 .where("start < stop")
                 .select("number", "shard", F.explode(F.sequence("start", F.col("stop") - 1)).alias("position")))
    uses = (blocks.where("uses > 0").join(quotas.select("number", "per_round"), "number")
            .select("number", "block", "turn", "per_round",
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("uses") - 1)).alias("repeat"))
            .withColumn("position", F.col("repeat") * F.col("per_round") + F.col("turn"))
            .join(stretches, ["number", "position"])
            .groupBy("number", "block")
            .agg(F.array_sort(F.collect_list(F.struct("repeat", "shard"))).alias("uses")))
    starts = blocks.select("number", "block", "start").join(uses, ["number", "block"], "left")

    inside = Window.partitionBy("number", "block").orderBy("order", "doc_id", "size")
    once_more = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("start") - F.col("before")))
    return (placed.withColumn("before", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
                              - F.col("size"))
            .join(starts, ["number", "block"])
            .withColumn("extra", once_more)
            .withColumn("draws", F.expr("""filter(transform(coalesce(uses, array()), u -> named_struct(
                                               'shard', u.shard, 'repeat', u.repeat,
                                               'words', IF(u.repeat < full, size, extra))), d -> d.words > 0)"""))
            .select("doc_id", "size", "source_size", "target",
                    F.expr("aggregate(draws, 0L, (words, d) -> words + d.words)").alias("taken"), "draws"))


def mixed_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The mixed corpus: ``docs`` repeated or left out as the mix says, shuffled inside each shard.

    A document cut at the target appears whole.  The columns are those of
    ``docs``; a row without an id is left out, since nothing names it.
    """
    draws = (mix_sources(docs, shards=shards, seed=seed).where("doc_id IS NOT NULL AND taken > 0")
             .groupBy("doc_id").agg(F.first("draws").alias("_draws")))
    drawn = (pack(docs, "doc_id").join(draws, "doc_id").select("doc_id", "row", F.explode("_draws").alias("draw"))
             .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "draw.repeat"))
             .repartitionByRange(shards, F.col("draw.shard"))
             .sortWithinPartitions("draw.shard", "order"))
    return drawn.select(*unpacked(docs, "doc_id"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the standard mix of sources takes, and in which shards."""
    return mix_sources(read_documents(spark, folder))

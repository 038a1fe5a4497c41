"""Approximate aggregates: mergeable sketches with stated error bounds."""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.config import ensure_checkpoint_dir, ship_by_value
from orderstar.operators.analytics import lead_days
from orderstar.operators.files import file_day

# HLL sketches with 2^12 buckets: about 1.6% relative standard error, and
# exact while a sketch is still in its sparse (list) mode, as small groups are.
HLL_LG_K = 12
# 2^16 buckets, about 0.4%: every month of a long history must be close, not only most
HLL_LG_K_MONTHS = 16


def approx_distinct_clients_by_region(view: DataFrame) -> DataFrame:
    return view.groupBy("region").agg(
        F.count("*").alias("nb_commandes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", HLL_LG_K)).alias("approx_clients"))


def approx_distinct_orders_by_month(staged: DataFrame) -> DataFrame:
    """Per file month: exact rows and a distinct-order estimate.

    One sketch per file is built map-side and the per-file sketches are
    unioned per month, so the history is read once and no order id is
    shuffled.
    """
    per_file = staged.groupBy("export_file").agg(
        F.count("*").alias("_rows"), F.hll_sketch_agg("order_id", HLL_LG_K_MONTHS).alias("_sketch"))
    return (per_file.groupBy(F.trunc(file_day("export_file"), "MM").alias("file_month"))
            .agg(F.sum("_rows").cast("bigint").alias("n_rows"),
                 F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("approx_orders")))


# Quantile sketch accuracy: rank error at most 1/QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def approx_lead_time_quantiles(view: DataFrame) -> DataFrame:
    leads = (view.where(F.col("order_date").isNotNull() & F.col("delivery_date").isNotNull())
             .select("region", lead_days().alias("lead")).where("lead >= 0"))
    q = F.percentile_approx("lead", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (leads.groupBy("region").agg(F.count("*").alias("n_orders"), q.alias("_q"))
            .select("region", "n_orders", *[F.col("_q")[i].cast("int").alias(n)
                                            for i, n in enumerate(("p50", "p90", "p99"))]))


# Misra-Gries summaries keep this many counters per partition, so an estimate
# undercounts by at most (rows of the partition) / (MG_COUNTERS + 1).
MG_COUNTERS = 2_000


def _misra_gries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, int] = {}
    seen = 0
    for pdf in batches:
        seen += len(pdf)
        for key, n in pdf["client_id"].value_counts().items():
            counts[key] = counts.get(key, 0) + int(n)
            if len(counts) > 4 * MG_COUNTERS:
                counts = _prune(counts)
    counts = _prune(counts)
    # the row with a null id carries the partition's row count
    yield pd.DataFrame({"client_id": list(counts.keys()) + [None],
                        "est": list(counts.values()) + [seen]}, columns=["client_id", "est"])


def _prune(counts: dict[str, int]) -> dict[str, int]:
    """Keep the MG_COUNTERS largest counters, all lowered by the next count."""
    if len(counts) <= MG_COUNTERS:
        return counts
    ordered = sorted(counts.values(), reverse=True)
    cut = ordered[MG_COUNTERS]
    return {k: v - cut for k, v in counts.items() if v > cut}


def approx_top_clients(staged: DataFrame, share: float = 0.02, slack: float = 0.01) -> DataFrame:
    """Heavy-hitter clients in one pass with per-partition Misra-Gries summaries.

    Summing the partition summaries undercounts any client by at most
    N / (MG_COUNTERS + 1), which is under 0.1% of N.  Clients whose estimate
    reaches ``share - slack/2`` of N are returned: every client at ``share``
    or above is found and none below ``slack`` can pass.
    """
    rows = staged.where(F.col("client_id").isNotNull()).select("client_id")
    schema = T.StructType([T.StructField("client_id", T.StringType()),
                           T.StructField("est", T.LongType())])
    # the summaries are small and read twice below, the rows only once
    ensure_checkpoint_dir(staged.sparkSession)
    summaries = rows.mapInPandas(_misra_gries, schema).checkpoint()
    est = summaries.groupBy("client_id").agg(F.sum("est").alias("est_rows"))
    # the null-id group is the single row holding N, the number of rows read
    total = est.where(F.col("client_id").isNull()).select(F.col("est_rows").alias("_n"), F.lit(0).alias("_k"))
    return (est.where(F.col("client_id").isNotNull()).withColumn("_k", F.lit(0))
            .join(F.broadcast(total), "_k")
            .where(F.col("est_rows") >= F.col("_n") * (share - slack / 2))
            .select("client_id", F.col("est_rows").cast("bigint").alias("est_rows")))


ship_by_value(sys.modules[__name__])

"""Insert-only dimensions, surrogate keys and business-id lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderstar.config import ensure_checkpoint_dir
from orderstar.operators.files import file_order_key
from orderstar.operators.quality import STAGED_NULLED_SQL
from orderstar.schemas import CLIENT_PLACEHOLDER, PRODUCT_PLACEHOLDER

# Ids per key-numbering bucket; buckets are numbered in parallel.
KEY_BUCKET_ROWS = 200_000
# Rows of one member that a join brings to one task.
MEMBER_ROWS = 200_000

CLIENT = ("client_key", "client_id", "client_name", CLIENT_PLACEHOLDER)
PRODUCT = ("product_key", "product_id", "product_name", PRODUCT_PLACEHOLDER)


def member_names(staged: DataFrame, id_col: str, name_col: str, placeholder: str) -> DataFrame:
    """One row per non-null id: its smallest non-null name, else the placeholder.

    A grouped ``min`` is combined map-side, so an id that holds a large share
    of all rows costs one partial aggregate per task, not one giant group.
    """
    return (staged.where(F.col(id_col).isNotNull())
            .groupBy(id_col)
            .agg(F.coalesce(F.min(name_col), F.lit(placeholder)).alias(name_col)))


def _bucket_count(spark, n: int) -> int:
    """Buckets of at most KEY_BUCKET_ROWS ids, and at least one per core (or per id)."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(n, max(-(-n // KEY_BUCKET_ROWS), cores)))


def assign_keys(new_ids: DataFrame, id_col: str, key_col: str, base: int) -> tuple[DataFrame, int]:
    """Number ids ``base + 1, base + 2, ...`` in id (code-point) order.

    ``new_ids`` holds each id once; its other columns are carried along.
    The ids are range-partitioned into buckets and frozen with a reliable
    checkpoint; each bucket is numbered by its own window and shifted by the
    row counts of the buckets before it (one count per bucket, so the offsets
    table is bounded by the bucket count).  Keys equal ``base + global rank``
    whatever the bucket boundaries, and no step runs on a single partition.
    Returns the keyed ids and their number.
    """
    spark = new_ids.sparkSession
    ensure_checkpoint_dir(spark)
    ids = new_ids.where(F.col(id_col).isNotNull())
    n = ids.count()
    if n == 0:
        return ids.withColumn(key_col, F.lit(None).cast("bigint")).limit(0), 0
    ranged = (ids.repartitionByRange(_bucket_count(spark, n), id_col)
              .withColumn("_bucket", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = sorted((r["_bucket"], r["_n"]) for r in
                    ranged.groupBy("_bucket").agg(F.count("*").alias("_n")).collect())
    offsets, total = [], 0
    for bucket, size in counts:
        offsets.append((bucket, total))
        total += size
    offset_table = spark.createDataFrame(offsets, "_bucket int, _offset bigint")
    ranked = ranged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(id_col)))
    keyed = (ranked.join(F.broadcast(offset_table), "_bucket")
             .select(*new_ids.columns,
                     (F.lit(base) + F.col("_offset") + F.col("_rank")).cast("bigint").alias(key_col)))
    return keyed, total


def max_key(dim: DataFrame, key_col: str) -> int:
    row = dim.agg(F.max(key_col).alias("m")).collect()[0]
    return int(row["m"] or 0)


def new_members(dim: DataFrame, staged: DataFrame, spec: tuple) -> DataFrame:
    """Ids of the batch that the dimension lacks, named from the batch."""
    key_col, id_col, name_col, placeholder = spec
    names = member_names(staged, id_col, name_col, placeholder)
    return names.join(dim.select(id_col), id_col, "left_anti")


def added_members(dim: DataFrame, staged: DataFrame, spec: tuple) -> tuple[DataFrame, int]:
    """The batch's new members with fresh keys above the dimension's maximum, and their number."""
    key_col, id_col, name_col, _ = spec
    fresh = new_members(dim, staged, spec)
    keys, n_added = assign_keys(fresh, id_col, key_col, max_key(dim, key_col))
    return keys.select(key_col, id_col, name_col), n_added


def grow_dimension(dim: DataFrame, staged: DataFrame, spec: tuple) -> tuple[DataFrame, int]:
    """The dimension plus the batch's new members.

    Stored rows never change: insert-only, first name kept for ever.
    Returns the grown dimension and the number of members added.
    """
    added, n_added = added_members(dim, staged, spec)
    return dim.select(*added.columns).unionByName(added), n_added


def first_file_names(staged: DataFrame, spec: tuple) -> DataFrame:
    """Per id, the first file (by date in the name, then name) holding it and its name there."""
    _, id_col, name_col, placeholder = spec
    per_file = (staged.where(F.col(id_col).isNotNull())
                .groupBy(id_col, "export_file")
                .agg(F.min(name_col).alias("_name"), F.count("*").alias("_rows")))
    per_file = per_file.withColumn("_order", file_order_key("export_file"))
    return (per_file.groupBy(id_col)
            .agg(F.min_by(F.struct(F.col("export_file"), F.coalesce("_name", F.lit(placeholder))
                                   .alias("name")), "_order").alias("_first"),
                 F.count("*").alias("n_files"), F.sum("_rows").alias("n_rows"))
            .select(id_col, F.col("_first.export_file").alias("first_file"),
                    F.col("_first.name").alias("first_name"), "n_files", "n_rows"))


def resolve_keys(staged: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """Swap business ids for keys; rows with a null or unknown id drop out.

    Plain equi-joins: Spark broadcasts a dimension only when its measured size
    is under the broadcast threshold, and AQE splits the partition of a
    client that holds a large share of the rows.
    """
    return (staged
            .join(clients.select("client_id", "client_key"), "client_id")
            .join(products.select("product_id", "product_key"), "product_id"))


def join_members(orders: DataFrame, members: DataFrame, on: str, how: str = "inner",
                 counted: DataFrame | None = None, most: int = MEMBER_ROWS) -> DataFrame:
    """``orders`` joined with the dimension rows ``members`` on ``on``, however many orders one member has.

    A plain join brings all orders of a member to one task.  So the orders of a
    member with more than ``most`` are dealt out by order id, and the member is
    repeated for each part.  ``counted`` holds at least as many rows of each
    member as ``orders`` and is cheaper to count.
    """
    large = ((orders if counted is None else counted).where(F.col(on).isNotNull())
             .groupBy(on).count().where(F.col("count") > most)
             .select(on, F.ceil(F.col("count") / most).cast("int").alias("_parts")).collect())
    if large:  # at most one row for every ``most`` orders
        schema = StructType([orders.schema[on], StructField("_parts", IntegerType())])
        parts = F.broadcast(orders.sparkSession.createDataFrame(large, schema))
        orders, members = orders.join(parts, on, "left"), members.join(parts, on, "left")
    else:
        orders, members = orders.withColumn("_parts", F.lit(1)), members.withColumn("_parts", F.lit(1))
    by_order, n_parts = F.xxhash64("order_id"), F.coalesce("_parts", F.lit(1)).cast("bigint")
    # orders without a member match nothing and are dealt out as well
    dealt = orders.withColumn("_part", F.when(F.col(on).isNull(), by_order).otherwise(F.pmod(by_order, n_parts)))
    repeated = members.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), n_parts - 1)))
    return dealt.drop("_parts").join(repeated.drop("_parts"), [on, "_part"], how).drop("_part")


def client_name_scd1(dim: DataFrame, staged: DataFrame) -> DataFrame:
    """Opt-in type-1 client dimension: each name becomes its latest real staged name.

    The latest file (by date in its name, then name) that names the id wins,
    with its smallest name; placeholders never replace a real name because
    only non-null staged names take part.  Keys of stored clients stay; new
    clients get keys above the maximum.
    """
    named = (staged.where(F.col("client_id").isNotNull() & F.col("client_name").isNotNull())
             .groupBy("client_id", "export_file").agg(F.min("client_name").alias("_name"))
             .groupBy("client_id")
             .agg(F.max_by("_name", file_order_key("export_file")).alias("_latest")))
    ids = (staged.where(F.col("client_id").isNotNull()).select("client_id").distinct()
           .join(dim.select("client_id"), "client_id", "left_anti"))
    fresh, _ = assign_keys(ids, "client_id", "client_key", max_key(dim, "client_key"))
    members = (dim.select("client_key", "client_id", F.col("client_name").alias("_stored"))
               .unionByName(fresh.select("client_key", "client_id",
                                         F.lit(None).cast("string").alias("_stored"))))
    return (members.join(named, "client_id", "left")
            .select("client_key", "client_id",
                    F.coalesce("_latest", "_stored", F.lit(CLIENT_PLACEHOLDER)).alias("client_name")))


# ---- reference SQL (DuckDB dialect) over the stored tables, used as test oracles ----

CLIENT_FIRST_SEEN_SQL = f"""
WITH s AS ({STAGED_NULLED_SQL}),
per_file AS (
  SELECT client_id, export_file, min(client_name) AS name, count(*) AS n,
         coalesce(regexp_extract(export_file, '([0-9]{{8}})[.][A-Za-z0-9]+$', 1), '') AS digits
  FROM s WHERE client_id IS NOT NULL GROUP BY client_id, export_file),
ordered AS (
  SELECT *, CASE WHEN TRY_STRPTIME(digits, '%Y%m%d') IS NULL THEN '00000000' ELSE digits END
            || '|' || export_file AS seq FROM per_file)
SELECT client_id, arg_min(export_file, seq) AS first_file,
       arg_min(coalesce(name, '{CLIENT_PLACEHOLDER}'), seq) AS first_name,
       count(*) AS n_files, CAST(sum(n) AS BIGINT) AS n_rows
FROM ordered WHERE client_id NOT IN (SELECT client_id FROM client_dim)
GROUP BY client_id
"""

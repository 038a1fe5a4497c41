"""One staged row per order within each export file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.schemas import EXPORT_COLUMNS

# Tie-break: the other twelve export columns in file order, ascending, nulls last.
TIE_BREAK_COLUMNS = [c for c in EXPORT_COLUMNS if c != "order_id"]


def keyed_rows(staged: DataFrame) -> DataFrame:
    """Rows that carry both a client id and a product id (token-nulled input)."""
    return staged.where(F.col("client_id").isNotNull() & F.col("product_id").isNotNull())


def without_json(staged: DataFrame) -> DataFrame:
    """``staged`` without its operational JSON, the widest column, for reports that don't use it.

    The dedup compares the JSON last, so the row it chooses is the same in every other export column.
    """
    return staged.withColumn("operational_data", F.lit(None).cast("string"))


def dedup_orders(staged: DataFrame, group_by: list[str] | None = None,
                 priority: list | None = None) -> DataFrame:
    """Keep the first row per (export_file, order_id) under a fixed ordering.

    Input is token-nulled staged text.  Rows without client or product are
    dropped first, so such a row never displaces a loadable one.  The window
    is a row_number filter, which Spark plans as a per-partition group limit
    before the shuffle and a final one after it.
    """
    group_by = ["export_file", "order_id"] if group_by is None else group_by
    order = list(priority or []) + [F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS]
    order.append(F.col("line_no").asc_nulls_last())
    w = Window.partitionBy(*group_by).orderBy(*order)
    return (keyed_rows(staged)
            .withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1")
            .drop("_rn"))

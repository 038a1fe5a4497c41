"""Per-product outliers against the product's lower median."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_ROWS = 5


def _medians(view: DataFrame, value: str) -> DataFrame:
    """Lower median per product with at least MIN_ROWS non-null values.

    ``percentile_disc`` keeps a count per distinct value, so a popular
    product costs memory per distinct quantity or price, not per row.
    """
    return (view.where(F.col(value).isNotNull()).groupBy("product_id")
            .agg(F.count("*").alias("_n"),
                 F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})").alias("_med"))
            .where(F.col("_n") >= MIN_ROWS).select("product_id", "_med"))


def quantity_outliers(view: DataFrame, factor: int = 10) -> DataFrame:
    med = _medians(view, "quantity")
    return (view.join(med, "product_id")
            .where(F.col("quantity") > F.col("_med") * factor)
            .select("order_id", "product_id", "quantity", F.col("_med").cast("int").alias("median_quantity")))


def price_outliers(view: DataFrame, factor: int = 3) -> DataFrame:
    """Prices above ``factor`` times the product's median, or below it divided by ``factor``, in exact decimals."""
    med = _medians(view, "unit_price").withColumn("_med", F.col("_med").cast("decimal(10,2)"))
    high = F.col("unit_price") > F.col("_med") * factor
    low = F.col("unit_price") * factor < F.col("_med")
    return (view.join(med, "product_id").where(high | low)
            .select("order_id", "product_id", "unit_price",
                    F.col("_med").alias("median_price"),
                    F.when(high, "high").otherwise("low").alias("direction")))

"""The flat analytics view and the reports built on it.

The view is a lazy DataFrame: facts joined to both dimensions, revenue
computed in exact decimals, operational JSON leaves exposed as typed columns.
Reports group it without filtering: every status counts and null keys form
their own group.  Each report is one partial/final aggregate pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.cleaning import flatten_operational_json

VIEW_LEAVES = ["shipping_method", "shipping_priority", "shipping_instructions",
               "device_platform", "is_bulk", "is_international"]

REVENUE = "DECIMAL(31,2)"


def orders_analytics(facts: DataFrame, clients: DataFrame, products: DataFrame,
                     json_is_text: bool = True, strict: bool = False) -> DataFrame:
    """19-column view: one row per fact whose client and product keys resolve.

    A ``strict`` view fails on a priority or flag that isn't one, where the usual one gives null.
    """
    joined = (facts
              .join(clients.select("client_key", "client_id", "client_name"), "client_key")
              .join(products.select("product_key", "product_id", "product_name"), "product_key"))
    return flatten_operational_json(joined, is_text=json_is_text, leaves=VIEW_LEAVES,
                                    strict=strict).select(
        "order_id", "client_id", "client_name", "product_id", "product_name",
        "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)").alias("total_revenue"),
        "order_date", "delivery_date", "status", "region", "sales_rep",
        *VIEW_LEAVES,
    )


def register_view(view: DataFrame, name: str = "vw_orders_analytics") -> DataFrame:
    """Expose the view to SQL users under ``name``."""
    view.createOrReplaceTempView(name)
    return view


def _revenue_sum(c: str = "total_revenue"):
    return F.sum(c).cast(REVENUE)


def top_products(view: DataFrame, k: int = 5) -> DataFrame:
    """The k product names with most revenue; null revenue ranks first."""
    return (view.groupBy("product_name").agg(_revenue_sum().alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_first(), F.col("product_name").asc_nulls_last())
            .limit(k))


def revenue_by(view: DataFrame, key: str) -> DataFrame:
    """Revenue per value of ``key`` rounded half up to cents, descending, nulls first."""
    return (view.groupBy(key).agg(F.round(F.sum("total_revenue"), 2).cast(REVENUE).alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_first(), F.col(key).asc_nulls_last()))


def revenue_by_region(view: DataFrame) -> DataFrame:
    return revenue_by(view, "region")


def revenue_by_sales_rep(view: DataFrame) -> DataFrame:
    return revenue_by(view, "sales_rep")


def count_by(view: DataFrame, key: str) -> DataFrame:
    return (view.groupBy(key).agg(F.count("*").alias("nb_commandes"))
            .orderBy(F.col("nb_commandes").desc(), F.col(key).asc_nulls_first()))


def orders_by_platform(view: DataFrame) -> DataFrame:
    return count_by(view, "device_platform")


def orders_by_shipping_method(view: DataFrame) -> DataFrame:
    return count_by(view, "shipping_method")


def percent_half_up(part, whole):
    """part * 100 / whole rounded half up to 2 decimals, in exact integer arithmetic."""
    cents = F.expr(f"(CAST({part} AS BIGINT) * 20000 + {whole}) div (2 * CAST({whole} AS BIGINT))")
    return (cents.cast("decimal(38,0)") / 100).cast("decimal(38,2)")


def international_share(view: DataFrame) -> DataFrame:
    """Count and share of orders per international flag; nulls count in the total."""
    groups = view.groupBy("is_international").agg(F.count("*").alias("nb"))
    # the window runs over at most three aggregated rows (true, false, null)
    with_total = groups.withColumn("_total", F.sum("nb").over(Window.partitionBy()))
    return (with_total.select("is_international", "nb",
                              percent_half_up("nb", "_total").alias("pourcentage"))
            .orderBy(F.col("nb").desc(), F.col("is_international").asc_nulls_first()))


def revenue_by_client(view: DataFrame) -> DataFrame:
    return (view.groupBy("client_id", "client_name")
            .agg(F.count("*").alias("nb_commandes"), _revenue_sum().alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("total_quantity")))


def revenue_by_product(view: DataFrame) -> DataFrame:
    return (view.groupBy("product_id", "product_name")
            .agg(F.count("*").alias("nb_commandes"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 _revenue_sum().alias("revenue")))


def monthly_revenue_by_region(view: DataFrame) -> DataFrame:
    return (view.withColumn("order_month", F.trunc("order_date", "MM"))
            .groupBy("order_month", "region")
            .agg(F.count("*").alias("nb_commandes"), _revenue_sum().alias("revenue")))


def revenue_rollup_region_rep(view: DataFrame) -> DataFrame:
    """Detail rows per (region, rep), region subtotals and a grand total, in one rollup."""
    rolled = view.rollup("region", "sales_rep").agg(
        F.count("*").alias("nb_commandes"), _revenue_sum().alias("revenue"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "region")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "region", "sales_rep", "nb_commandes", "revenue")


def lead_days():
    return F.datediff("delivery_date", "order_date")


def delivery_lead_time(view: DataFrame) -> DataFrame:
    """Lead-time count, mean, lower median and maximum per region and shipping method.

    The exact median is ``percentile_disc``, whose buffer counts distinct
    lead-time values, so a large group costs memory per distinct day count,
    not per row.
    """
    dated = (view.where(F.col("order_date").isNotNull() & F.col("delivery_date").isNotNull())
             .select("region", "shipping_method", lead_days().alias("lead")))
    ok = F.when(F.col("lead") >= 0, F.col("lead"))
    return (dated.groupBy("region", "shipping_method").agg(
        F.count(ok).alias("n_orders"),
        F.count(F.when(F.col("lead") < 0, 1)).alias("n_negative"),
        F.avg(ok).cast("double").alias("avg_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN lead >= 0 THEN lead END)")
        .cast("int").alias("median_days"),
        F.max(ok).cast("int").alias("max_days")))


def client_activity(view: DataFrame) -> DataFrame:
    return (view.groupBy("client_id", "client_name").agg(
        F.count("*").alias("nb_commandes"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct(F.trunc("order_date", "MM")).alias("active_months"),
        _revenue_sum().alias("revenue")))


def monthly_active_clients(view: DataFrame) -> DataFrame:
    return (view.where(F.col("order_date").isNotNull())
            .groupBy(F.trunc("order_date", "MM").alias("order_month"))
            .agg(F.count_distinct("client_id").alias("active_clients"),
                 F.count("*").alias("nb_commandes")))


def international_share_by_region(view: DataFrame) -> DataFrame:
    agg = view.groupBy("region").agg(
        F.count("*").alias("nb"),
        F.count(F.when(F.col("is_international"), 1)).alias("nb_international"),
        F.count(F.when(F.col("is_international").isNull(), 1)).alias("nb_unknown"))
    return agg.select("region", "nb", "nb_international", "nb_unknown",
                      percent_half_up("nb_international", "nb").alias("pourcentage"))


# Region spellings that get their own column in the rep-by-region matrix.
MATRIX_REGIONS = ["West", "Central", "South", "East", "North"]


def rep_region_matrix(view: DataFrame) -> DataFrame:
    """Revenue per sales rep (rows) and region (columns): conditional sums in one aggregate."""
    named = F.col("region").isin(MATRIX_REGIONS)
    cells = [F.sum(F.when(F.col("region") == r, F.col("total_revenue"))).cast(REVENUE).alias(r.lower())
             for r in MATRIX_REGIONS]
    other = F.sum(F.when(~named | F.col("region").isNull(), F.col("total_revenue")))
    return view.groupBy("sales_rep").agg(
        *cells, other.cast(REVENUE).alias("other_regions"), _revenue_sum().alias("total"))


# ---- reference SQL (DuckDB dialect) over the stored tables, used as test oracles ----

ORDERS_ANALYTICS_SQL = """
WITH j AS (
  SELECT f.order_id, c.client_id, c.client_name, p.product_id, p.product_name,
         f.quantity, f.unit_price, f.order_date, f.delivery_date, f.status, f.region, f.sales_rep,
         json_extract_string(f.operational_data, '$.shipping.method') AS m,
         json_extract_string(f.operational_data, '$.shipping.priority') AS pr,
         json_extract_string(f.operational_data, '$.shipping.instructions') AS ins,
         json_extract_string(f.operational_data, '$.device.platform') AS pf,
         json_extract_string(f.operational_data, '$.flags.is_bulk') AS bulk,
         json_extract_string(f.operational_data, '$.flags.is_international') AS intl
  FROM order_facts f
  JOIN client_dim c ON f.client_key = c.client_key
  JOIN product_dim p ON f.product_key = p.product_key
)
SELECT order_id, client_id, client_name, product_id, product_name, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(21,2)) AS total_revenue,
       order_date, delivery_date, status, region, sales_rep,
       m AS shipping_method,
       CASE WHEN regexp_matches(trim(pr), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(pr) AS INTEGER) END
         AS shipping_priority,
       ins AS shipping_instructions,
       pf AS device_platform,
       CASE WHEN lower(trim(bulk)) IN ('true','t','tr','tru','yes','ye','y','on','1') THEN true
            WHEN lower(trim(bulk)) IN ('false','f','fa','fal','fals','no','n','off','of','0') THEN false
       END AS is_bulk,
       CASE WHEN lower(trim(intl)) IN ('true','t','tr','tru','yes','ye','y','on','1') THEN true
            WHEN lower(trim(intl)) IN ('false','f','fa','fal','fals','no','n','off','of','0') THEN false
       END AS is_international
FROM j
"""


def _over_view(body: str) -> str:
    return f"WITH v AS ({ORDERS_ANALYTICS_SQL})\n{body}"


TOP_PRODUCTS_SQL = _over_view("""
SELECT product_name, CAST(sum(total_revenue) AS DECIMAL(31,2)) AS revenue
FROM v GROUP BY product_name
ORDER BY revenue DESC NULLS FIRST, product_name ASC LIMIT 5""")

REVENUE_BY_REGION_SQL = _over_view("""
SELECT region, CAST(round(sum(total_revenue), 2) AS DECIMAL(31,2)) AS revenue FROM v GROUP BY region""")

REVENUE_BY_SALES_REP_SQL = _over_view("""
SELECT sales_rep, CAST(round(sum(total_revenue), 2) AS DECIMAL(31,2)) AS revenue FROM v GROUP BY sales_rep""")

ORDERS_BY_PLATFORM_SQL = _over_view("""
SELECT device_platform, count(*) AS nb_commandes FROM v GROUP BY device_platform""")

ORDERS_BY_SHIPPING_METHOD_SQL = _over_view("""
SELECT shipping_method, count(*) AS nb_commandes FROM v GROUP BY shipping_method""")

INTERNATIONAL_SHARE_SQL = _over_view("""
SELECT is_international, count(*) AS nb,
       CAST(round(CAST(count(*) AS DECIMAL(38,10)) * 100 / sum(count(*)) OVER (), 2) AS DECIMAL(38,2))
         AS pourcentage
FROM v GROUP BY is_international""")

REVENUE_BY_CLIENT_SQL = _over_view("""
SELECT client_id, client_name, count(*) AS nb_commandes,
       CAST(sum(total_revenue) AS DECIMAL(31,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM v GROUP BY client_id, client_name""")

REVENUE_BY_PRODUCT_SQL = _over_view("""
SELECT product_id, product_name, count(*) AS nb_commandes,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_revenue) AS DECIMAL(31,2)) AS revenue
FROM v GROUP BY product_id, product_name""")

MONTHLY_REVENUE_BY_REGION_SQL = _over_view("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, region,
       count(*) AS nb_commandes, CAST(sum(total_revenue) AS DECIMAL(31,2)) AS revenue
FROM v GROUP BY ALL""")

REVENUE_ROLLUP_REGION_REP_SQL = _over_view("""
SELECT CASE grouping(region, sales_rep) WHEN 0 THEN 'detail' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region, sales_rep, count(*) AS nb_commandes, CAST(sum(total_revenue) AS DECIMAL(31,2)) AS revenue
FROM v GROUP BY ROLLUP (region, sales_rep)""")

DELIVERY_LEAD_TIME_SQL = _over_view("""
SELECT region, shipping_method,
       count(*) FILTER (WHERE lead >= 0) AS n_orders,
       count(*) FILTER (WHERE lead < 0) AS n_negative,
       avg(lead) FILTER (WHERE lead >= 0) AS avg_days,
       CAST(quantile_disc(lead, 0.5) FILTER (WHERE lead >= 0) AS INTEGER) AS median_days,
       CAST(max(lead) FILTER (WHERE lead >= 0) AS INTEGER) AS max_days
FROM (SELECT *, delivery_date - order_date AS lead FROM v
      WHERE order_date IS NOT NULL AND delivery_date IS NOT NULL)
GROUP BY region, shipping_method""")

CLIENT_ACTIVITY_SQL = _over_view("""
SELECT client_id, client_name, count(*) AS nb_commandes, min(order_date) AS first_order,
       max(order_date) AS last_order, count(DISTINCT date_trunc('month', order_date)) AS active_months,
       CAST(sum(total_revenue) AS DECIMAL(31,2)) AS revenue
FROM v GROUP BY client_id, client_name""")

MONTHLY_ACTIVE_CLIENTS_SQL = _over_view("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(DISTINCT client_id) AS active_clients, count(*) AS nb_commandes
FROM v WHERE order_date IS NOT NULL GROUP BY 1""")

INTERNATIONAL_SHARE_BY_REGION_SQL = _over_view("""
SELECT region, count(*) AS nb, count(*) FILTER (WHERE is_international) AS nb_international,
       count(*) FILTER (WHERE is_international IS NULL) AS nb_unknown,
       CAST(round(CAST(count(*) FILTER (WHERE is_international) AS DECIMAL(38,10)) * 100 / count(*), 2)
            AS DECIMAL(38,2)) AS pourcentage
FROM v GROUP BY region""")

REP_REGION_MATRIX_SQL = _over_view("""
SELECT sales_rep,
  CAST(sum(total_revenue) FILTER (WHERE region = 'West') AS DECIMAL(31,2)) AS west,
  CAST(sum(total_revenue) FILTER (WHERE region = 'Central') AS DECIMAL(31,2)) AS central,
  CAST(sum(total_revenue) FILTER (WHERE region = 'South') AS DECIMAL(31,2)) AS south,
  CAST(sum(total_revenue) FILTER (WHERE region = 'East') AS DECIMAL(31,2)) AS east,
  CAST(sum(total_revenue) FILTER (WHERE region = 'North') AS DECIMAL(31,2)) AS north,
  CAST(sum(total_revenue) FILTER (WHERE region IS NULL OR region NOT IN ('West','Central','South','East','North'))
       AS DECIMAL(31,2)) AS other_regions,
  CAST(sum(total_revenue) AS DECIMAL(31,2)) AS total
FROM v GROUP BY sales_rep""")

"""Which clients are new, kept, returned or lost in each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.analytics import _over_view


def client_retention(view: DataFrame) -> DataFrame:
    """Per month from the first to the last order: active, new, kept, returned and lost clients.

    A client's orders come down to the months it ordered in before anything is
    sorted, so a client with very many orders weighs no more than others.
    """
    active = (view.where("order_date IS NOT NULL").select("client_id", F.trunc("order_date", "MM").alias("order_month")).distinct())
    months = Window.partitionBy("client_id").orderBy("order_month")
    last, next_ = F.lag("order_month").over(months), F.lead("order_month").over(months)
    following = F.add_months("order_month", 1)
    seen = active.select("order_month", last.alias("last"), (~next_.eqNullSafe(following)).alias("leaves"))
    came_back = F.col("last") < F.add_months("order_month", -1)
    counts = seen.groupBy("order_month").agg(
        F.count("*").alias("active_clients"), F.count_if(F.col("last").isNull()).alias("new_clients"),
        F.count_if(F.col("last") == F.add_months("order_month", -1)).alias("kept_clients"),
        F.count_if(came_back).alias("returned_clients"), F.count_if("leaves").alias("leaving"))
    span = counts.agg(F.min("order_month").alias("from"), F.max("order_month").alias("to"))
    calendar = span.where("from IS NOT NULL").select(F.explode(F.sequence("from", "to", F.expr("INTERVAL 1 MONTH"))).alias("order_month"))
    # those who leave are lost to the month after
    lost = counts.select(following.alias("order_month"), F.col("leaving").alias("lost_clients"))
    names = ["active_clients", "new_clients", "kept_clients", "returned_clients", "lost_clients"]
    return (calendar.join(counts.drop("leaving"), "order_month", "left").join(lost, "order_month", "left")
            .select("order_month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names]))


CLIENT_RETENTION_SQL = _over_view("""
, active AS (SELECT DISTINCT client_id, date_trunc('month', order_date)::DATE AS m FROM v WHERE order_date IS NOT NULL),
calendar AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS order_month FROM active)
SELECT order_month,
  (SELECT count(*) FROM active WHERE m = order_month) AS active_clients,
  (SELECT count(*) FROM active a WHERE m = order_month AND NOT EXISTS (
     SELECT 1 FROM active b WHERE b.client_id = a.client_id AND b.m < order_month)) AS new_clients,
  (SELECT count(*) FROM active a WHERE m = order_month AND EXISTS (
     SELECT 1 FROM active b WHERE b.client_id = a.client_id AND b.m = order_month - INTERVAL 1 MONTH)) AS kept_clients,
  (SELECT count(*) FROM active a WHERE m = order_month AND EXISTS (
     SELECT 1 FROM active b WHERE b.client_id = a.client_id AND b.m < order_month) AND NOT EXISTS (
     SELECT 1 FROM active b WHERE b.client_id = a.client_id AND b.m = order_month - INTERVAL 1 MONTH)) AS returned_clients,
  (SELECT count(*) FROM active a WHERE m = order_month - INTERVAL 1 MONTH AND NOT EXISTS (
     SELECT 1 FROM active b WHERE b.client_id = a.client_id AND b.m = order_month)) AS lost_clients
FROM calendar""")

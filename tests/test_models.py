"""Learned fields: never worse than a constant on rows the fit has not seen."""

import os

from pyspark.sql import functions as F

from orderstar import jobs
from orderstar.operators import models


def _split(rows):
    test = F.pmod(F.xxhash64(F.lit(99), "order_id"), F.lit(4)) == 0
    return rows.where(~test), rows.where(test)


def test_lead_time_is_never_worse_than_the_median(spark, data_dir):
    train, test = _split(models.lead_time_training_rows(jobs.view(spark, os.path.join(data_dir, "sf0.01"))))
    median, model = models.fit_lead_time(train)
    scored = models.predict_lead_time(test, median, model)
    error = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("label"))),
                       F.avg(F.abs(F.col("label") - F.lit(median)))).first()
    assert error[0] <= error[1]


def test_lead_time_model_is_used_where_there_is_a_signal(spark):
    rows = spark.range(2000).select(
        F.concat(F.lit("O"), "id").alias("order_id"), (F.col("id") % 2 * 20 + F.col("id") % 3).cast("double").alias("label"),
        F.when(F.col("id") % 2 == 0, "North").otherwise("South").alias("region"), F.lit("air").alias("shipping_method"),
        F.lit("P1").alias("product_id"), F.lit("C1").alias("client_id"), F.lit(1).alias("shipping_priority"),
        F.lit(1).alias("quantity"))
    median, model = models.fit_lead_time(rows)
    assert model is not None
    by_region = {r[0]: r[1] for r in models.predict_lead_time(rows, median, model).groupBy("region")
                 .agg(F.avg("prediction")).collect()}
    assert by_region["North"] < 5 < 15 < by_region["South"]


def test_open_orders_get_dates(spark, data_dir):
    rows = jobs.delivery_delay_model(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert rows and all(r.predicted_lead_days is not None for r in rows)
    assert all(r.predicted_delivery_date >= r.order_date for r in rows if r.order_date is not None)


def test_missing_fields_are_filled_and_given_ones_kept(spark):
    base = spark.range(600).select(
        F.concat(F.lit("O"), "id").alias("order_id"), F.lit("rep").alias("sales_rep"), F.lit("C").alias("client_id"),
        F.lit("P").alias("product_id"), F.lit(1).alias("quantity"),
        F.when(F.col("id") % 3 == 0, "East").otherwise("West").alias("region"))
    known = base.withColumns({"shipping_method": F.when(F.col("region") == "East", "air").otherwise("road"),
                              "device_platform": F.lit("ios")})
    holes = known.withColumns({"shipping_method": F.when(F.col("order_id") == "O1", "sea"),
                               "device_platform": F.lit(None).cast("string")})
    got = {r.order_id: r for r in models.impute_fields(known, holes).collect()}
    assert (got["O1"].shipping_method, got["O1"].shipping_method_from) == ("sea", "given")
    assert (got["O3"].shipping_method, got["O4"].shipping_method) == ("air", "road")
    assert got["O3"].shipping_method_from == "model" and got["O3"].device_platform == "ios"


def test_rows_to_learn_from_are_dealt_out(spark):
    rows = spark.range(1000).coalesce(1).select(F.concat(F.lit("O"), "id").alias("order_id"))
    parts = models._dealt_out(rows, most=100).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 1000 and max(r["count"] for r in parts) < 200

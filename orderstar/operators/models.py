"""Learned order attributes with Spark ML: delivery lead time and missing JSON fields.

Attributes are hashed into a fixed number of features, so neither the driver
nor a model grows with the number of clients and products.  Every model is
compared with a constant, the median or the most common value, on rows it has
not seen.  Where the data hold no signal the constant is used, and the output
says so.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.config import ensure_checkpoint_dir, new_work_dir
from orderstar.operators.analytics import lead_days

HASHED_FEATURES = 256
TRAINING_ROWS = 50_000  # a task's share of the rows to learn from
MIN_GAIN = 0.02  # how much better than the constant a model must be on unseen rows

LEAD_FEATURES = ["region", "shipping_method", "product_id", "client_id", "shipping_priority", "quantity"]
IMPUTE_FEATURES = ["region", "sales_rep", "client_id", "product_id", "quantity"]


def _hashed() -> HashingTF:
    return HashingTF(inputCol="attributes", outputCol="features", numFeatures=HASHED_FEATURES, binary=True)


def _described(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with their known attributes as ``name=value`` texts, ready to be hashed."""
    return rows.withColumn("attributes", F.array_compact(F.array(*[
        F.concat(F.lit(c + "="), F.col(c).cast("string")) for c in columns])))


def _dealt_out(rows: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """``rows`` written once, in parts of about ``most`` rows.

    A fit goes through its rows many times and keeps them unpacked, at far more than their size in the table; the parts
    in which the table is read would grow with it.
    """
    parts = -(-rows.count() // most)
    if parts > 1:
        rows = rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), "order_id")
    return rows.checkpoint()


def _fitted(stages: list, rows: DataFrame) -> PipelineModel:
    """A pipeline fitted on ``rows``, as it reads back from the work folder.

    A model fresh from its training still holds a summary of it, which would travel to the executors with every use.
    """
    path = f"{new_work_dir(rows.sparkSession, 'model')}/model"
    Pipeline(stages=stages).fit(rows).write().save(path)
    return PipelineModel.load(path)


def _held_out(seed: int) -> Column:
    """A fifth of the orders, always the same ones."""
    return F.pmod(F.xxhash64(F.lit(seed), "order_id"), F.lit(5)) == 0


def lead_time_training_rows(view: DataFrame) -> DataFrame:
    """Delivered orders with both dates and a non-negative lead time."""
    return (view.where(F.col("order_date").isNotNull() & F.col("delivery_date").isNotNull())
            .withColumn("label", lead_days().cast("double")).where("label >= 0"))


def fit_lead_time(rows: DataFrame, max_iter: int = 15, seed: int = 11) -> tuple[float, object | None]:
    """The median lead time, and a model if its absolute error on unseen orders is clearly smaller."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = _dealt_out(_described(rows, LEAD_FEATURES).select("order_id", "label", "attributes"))
    train, unseen = rows.where(~_held_out(seed)), rows.where(_held_out(seed))
    median = train.agg(F.percentile_approx("label", 0.5)).first()[0]
    if median is None:
        return 0.0, None
    trees = GBTRegressor(maxIter=max_iter, maxDepth=3, lossType="absolute", minInstancesPerNode=20, seed=seed)
    model = _fitted([_hashed(), trees], train)
    error = model.transform(unseen).agg(F.avg(F.abs(F.col("prediction") - F.col("label"))),
                                        F.avg(F.abs(F.col("label") - F.lit(median)))).first()
    return median, model if error[0] is not None and error[0] < (1 - MIN_GAIN) * error[1] else None


def predict_lead_time(rows: DataFrame, median: float, model) -> DataFrame:
    """``rows`` with ``prediction`` in days and ``predicted_by``: ``model`` or ``median``."""
    if model is None:
        return rows.withColumns({"prediction": F.lit(float(median)), "predicted_by": F.lit("median")})
    return model.transform(_described(rows, LEAD_FEATURES)).withColumn("predicted_by", F.lit("model"))


def delivery_delay_model(view: DataFrame) -> DataFrame:
    """Predicted lead time and delivery date of orders not yet delivered."""
    open_orders = view.where(F.col("delivery_date").isNull() & F.col("status").isin("pending", "confirmed", "shipped"))
    scored = predict_lead_time(open_orders, *fit_lead_time(lead_time_training_rows(view)))
    days = F.greatest(F.round("prediction"), F.lit(0)).cast("int")
    return scored.select("order_id", "client_id", "product_id", "region", "shipping_method", "status",
                         "order_date", F.col("prediction").alias("predicted_lead_days"),
                         F.date_add("order_date", days).alias("predicted_delivery_date"), "predicted_by")


def fit_field(known: DataFrame, target: str, max_iter: int = 30, seed: int = 3) -> tuple[str | None, object | None]:
    """The most common value of ``target``, and a model if it is right clearly more often on unseen orders."""
    train, unseen = known.where(~_held_out(seed)), known.where(_held_out(seed))
    common = train.groupBy(target).count().orderBy(F.desc("count"), target).limit(1).collect()
    if not common:
        return None, None
    label = StringIndexer(inputCol=target, outputCol="label", handleInvalid="keep")
    regression = LogisticRegression(maxIter=max_iter, regParam=0.01, family="multinomial", predictionCol="_value")
    model = _fitted([label, _hashed(), regression], train)
    right = model.transform(unseen).agg(F.avg((F.col("_value") == F.col("label")).cast("double")),
                                        F.avg((F.col(target) == common[0][0]).cast("double"))).first()
    return common[0][0], model if right[0] is not None and right[0] > right[1] + MIN_GAIN else None


def fill_field(rows: DataFrame, target: str, common: str | None, model) -> DataFrame:
    """``rows`` with ``target`` filled where it is null; ``<target>_from`` is ``given``, ``model`` or ``most common``."""
    source, columns = f"{target}_from", rows.columns
    if model is None:
        value, by = F.lit(common).cast("string"), "most common"
    else:
        rows = model.transform(_described(rows, IMPUTE_FEATURES))
        value, by = F.element_at(F.array(*map(F.lit, model.stages[0].labels)), F.col("_value").cast("int") + 1), "model"
    return (rows.withColumn(source, F.when(F.col(target).isNotNull(), "given").otherwise(by))
            .withColumn(target, F.coalesce(target, value)).select(*columns, source))


def impute_fields(known: DataFrame, missing: DataFrame,
                  targets: tuple[str, ...] = ("shipping_method", "device_platform")) -> DataFrame:
    """``missing`` with each target filled from what the ``known`` orders teach."""
    ensure_checkpoint_dir(known.sparkSession)
    known = _dealt_out(_described(known, IMPUTE_FEATURES).select("order_id", "attributes", *targets))
    for target in targets:
        missing = fill_field(missing, target, *fit_field(known.where(F.col(target).isNotNull()), target))
    return missing

"""What became of every staged row: whether it shaped a stored order, and if not, why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.cleaning import null_tokens
from orderstar.operators.constraints import rule_columns
from orderstar.operators.files import file_order_key
from orderstar.schemas import STAGED_COLUMNS
from orderstar.sources.tables import materialize


def staged_row_outcomes(staging: DataFrame) -> DataFrame:
    """``export_file, line_no, order_id, outcome, overwritten_by`` after loading every file in date order.

    ``outcome`` is the first that applies: ``failed_file`` (a row of the file
    breaks a load rule), ``missing_id`` (no client or product), ``not_chosen``
    (another row of the file stands for the order), ``overwritten`` (by the
    file named beside it), ``current``.
    """
    ruled = rule_columns(null_tokens(staging.select(*STAGED_COLUMNS)))
    rows = materialize(ruled.select("export_file", "line_no", "order_id", (F.size("rules") > 0).alias("bad"),
                                    F.col("_kept").alias("kept"),
                                    (F.col("client_id").isNull() | F.col("product_id").isNull()).alias("keyless")), "row-outcomes")
    failed = rows.where("bad").select("export_file").distinct()
    dropped = rows.join(failed, "export_file", "left_semi").withColumn("outcome", F.lit("failed_file"))
    loaded = rows.join(failed, "export_file", "left_anti")
    unused = loaded.where("NOT kept").withColumn("outcome", F.when(F.col("keyless"), "missing_id").otherwise("not_chosen"))
    # an order has one kept row for each file that brings it
    later = F.lead("export_file").over(Window.partitionBy("order_id").orderBy(file_order_key("export_file")))
    written = loaded.where("kept").withColumn("overwritten_by", later).withColumn(
        "outcome", F.when(F.col("overwritten_by").isNull(), "current").otherwise("overwritten"))
    nobody = F.lit(None).cast("string").alias("overwritten_by")
    columns = ["export_file", "line_no", "order_id", "outcome"]
    return (dropped.select(*columns, nobody).unionByName(unused.select(*columns, nobody))
            .unionByName(written.select(*columns, "overwritten_by")))

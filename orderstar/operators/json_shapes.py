"""The paths and types that occur in the operational JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.json_repair import OPERATIONAL_LEAVES
from orderstar.operators.cleaning import json_column, json_state_column, with_parts
from orderstar.operators.files import file_order_key
from orderstar.sources.tables import materialize

# The documented structure: an object with three objects in it, and their leaves.
DOCUMENTED = {"$": "object", "$.shipping": "object", "$.device": "object", "$.flags": "object"} | {
    path: {"shipping_priority": "number", "is_bulk": "boolean", "is_international": "boolean"}.get(name, "string")
    for name, path in OPERATIONAL_LEAVES}


def _json_type(value: str):
    """The JSON type of a variant, from the name Spark gives its schema."""
    schema = F.expr(f"schema_of_variant({value})")
    kind = F.when(schema == "VOID", "null").when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean")
    return kind.when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array").otherwise("number")


def json_shape_inventory(staged: DataFrame) -> DataFrame:
    """``path, json_type, n_rows, first_file, last_file, documented`` over token-nulled staged rows.

    Rows of one schema have the same paths, so one of them stands for all and
    only a few values are taken apart.  An array's schema says less than its
    elements, so such rows stand for themselves.  Values are taken apart level
    by level until none holds another.  Unrepairable JSON is left out.
    """
    rows = (with_parts(staged).where(json_state_column() != "corrupted")
            .select(json_column().alias("value"), "export_file", file_order_key("export_file").alias("seq"), "line_no"))
    schema = F.expr("schema_of_variant(value)")
    alone = F.when(schema.contains("ARRAY"), F.struct("export_file", "line_no"))
    shapes = (rows.select(schema.alias("shape"), alone.alias("alone"), F.to_json("value").alias("json"), "export_file", "seq")
              .groupBy("shape", "alone")
              .agg(F.count("*").alias("n"), F.min(F.struct("seq", "export_file")).alias("first"),
                   F.max(F.struct("seq", "export_file")).alias("last"), F.min("json").alias("json")))
    shapes = materialize(shapes.withColumn("id", F.monotonically_increasing_id()), "json-shapes")
    level = shapes.select("id", F.lit("$").alias("path"), F.expr("parse_json(json)").alias("value"))
    found = None
    while True:
        level = materialize(level.withColumn("json_type", _json_type("value")), "json-level")
        paths = level.select("id", "path", "json_type").distinct()
        found = paths if found is None else found.unionByName(paths)
        holders = level.where("json_type IN ('object', 'array')")
        if not holders.take(1):
            break
        level = level.sparkSession.sql("""
            SELECT id, concat(path, IF(json_type = 'array', '[]', concat('.', part.key))) AS path, part.value
            FROM {holders} AS holder, LATERAL variant_explode(holder.value) AS part""", holders=holders)
    documented = F.lit(False)
    for path, kind in DOCUMENTED.items():
        documented |= (F.col("path") == path) & (F.col("json_type") == kind)
    return (found.join(shapes.drop("json"), "id").groupBy("path", "json_type")
            .agg(F.sum("n").alias("n_rows"), F.min("first").alias("first"), F.max("last").alias("last"))
            .select("path", "json_type", "n_rows", F.col("first.export_file").alias("first_file"),
                    F.col("last.export_file").alias("last_file"), documented.alias("documented")))

"""Small builders shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.schemas import STAGED_SCHEMA


def lines_frame(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """(export_file, line_no, line) rows from file texts."""
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            if i == len(text.split("\n")) and line == "":
                continue
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "export_file string, line_no int, line string")


def staged_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def as_set(df: DataFrame) -> set:
    return {tuple(r) for r in df.collect()}

"""The cleaners as SQL functions, so analysts can clean any table from SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderstar.functions import dates, json_repair, numbers
from orderstar.functions.tokens import null_token_sql


def cleaning_function_ddl() -> dict[str, str]:
    """CREATE statements of the SQL cleaning functions, by name."""
    s = "s"
    nulled = null_token_sql(s)
    return {
        "clean_date": ("CREATE OR REPLACE TEMPORARY FUNCTION clean_date(s STRING) RETURNS DATE "
                       f"RETURN {dates.clean_date_sql(f'({nulled})')}"),
        "fix_json": ("CREATE OR REPLACE TEMPORARY FUNCTION fix_json(s STRING) RETURNS VARIANT "
                     f"RETURN {json_repair.fix_json_any_text_sql(s)}"),
        "clean_quantity": ("CREATE OR REPLACE TEMPORARY FUNCTION clean_quantity(s STRING) RETURNS INT "
                           f"RETURN {numbers.quantity_sql(f'({nulled})')}"),
        "clean_price": ("CREATE OR REPLACE TEMPORARY FUNCTION clean_price(s STRING) RETURNS DECIMAL(10,2) "
                        f"RETURN {numbers.price_sql(f'({nulled})')}"),
    }


def register_cleaning_functions(spark: SparkSession) -> list[str]:
    """Register the functions in the session; returns their names."""
    ddl = cleaning_function_ddl()
    for stmt in ddl.values():
        spark.sql(stmt)
    return list(ddl)

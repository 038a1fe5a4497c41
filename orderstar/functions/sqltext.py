"""Helpers for writing cleaning rules as Spark SQL expression text.

The cleaners are written once, as SQL expression text, so the same rule backs
the DataFrame jobs (through ``F.expr``) and the SQL functions analysts call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def in_list(values: list[str]) -> str:
    return "(" + ", ".join(lit(v) for v in values) + ")"


def col_expr(sql: str) -> Column:
    return F.expr(sql)

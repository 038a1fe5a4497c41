"""Load constraints: the rows that make a whole export file fail.

Each export file is checked on its own rows, so the check needs no stored
state and runs for any number of files at once: one projection, one window
(the same ordering the dedup uses) and an explode of the broken rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions import numbers
from orderstar.functions.sqltext import ident
from orderstar.operators.dedup import TIE_BREAK_COLUMNS
from orderstar.schemas import (MAX_ID_LEN, MAX_NAME_LEN, MAX_REGION_LEN, MAX_REP_LEN,
                               MAX_STATUS_LEN)


def _too_long(c, limit: int):
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.char_length(c) > limit, F.lit(False))


def rule_columns(staged: DataFrame) -> DataFrame:
    """Staged rows plus ``rules``, the constraint rules each row breaks, and
    ``_kept``, whether the dedup keeps the row (same window, no second shuffle)."""
    keyed = F.col("client_id").isNotNull() & F.col("product_id").isNotNull()
    w = Window.partitionBy("export_file", "order_id").orderBy(
        keyed.desc(), *[F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS],
        F.col("line_no").asc_nulls_last())
    kept = keyed & (F.row_number().over(w) == 1)
    q_ok = F.expr(numbers.quantity_ok_of("_qs"))
    p_bad = F.expr(numbers.price_syntax_bad_of("_ps"))
    p_ovf = F.expr(numbers.price_overflow_of("_ps"))
    fact_long = (_too_long("order_id", MAX_ID_LEN) | _too_long(F.lower("status"), MAX_STATUS_LEN)
                 | _too_long("region", MAX_REGION_LEN) | _too_long("sales_rep", MAX_REP_LEN))
    dim_long = ((F.col("client_id").isNotNull()
                 & (_too_long("client_id", MAX_ID_LEN) | _too_long("client_name", MAX_NAME_LEN)))
                | (F.col("product_id").isNotNull()
                   & (_too_long("product_id", MAX_ID_LEN) | _too_long("product_name", MAX_NAME_LEN))))
    rules = F.array_distinct(F.array_compact(F.array(
        F.when(keyed & F.col("order_id").isNull(), F.lit("null_order_id")),
        F.when(keyed & (~q_ok | p_bad), F.lit("bad_number")),
        F.when(kept & p_ovf, F.lit("price_overflow")),
        F.when((kept & fact_long) | dim_long, F.lit("too_long")),
    )))
    parts = staged.select("*", F.expr(numbers.stripped_sql(ident("quantity"))).alias("_qs"),
                          F.expr(numbers.stripped_sql(ident("unit_price"))).alias("_ps"))
    return parts.select(*staged.columns, kept.alias("_kept"), rules.alias("rules"))


def constraint_violations(staged: DataFrame) -> DataFrame:
    """(export_file, line_no, rule) for every rule a token-nulled staged row breaks."""
    return (rule_columns(staged)
            .select("export_file", "line_no", F.explode("rules").alias("rule")))


def failing_files(violations: DataFrame) -> DataFrame:
    """One row per export file with a violation, with a readable message."""
    per_rule = violations.groupBy("export_file", "rule").agg(F.count("*").alias("n"))
    return (per_rule.groupBy("export_file")
            .agg(F.array_join(F.sort_array(F.collect_list(
                F.concat("rule", F.lit(": "), F.col("n").cast("string"), F.lit(" row(s)")))), "; ")
                 .alias("error_message")))


def rejects_summary(staged: DataFrame) -> DataFrame:
    """Per export file and rule: rows the quarantine policy sets aside, and their first line.

    A desk gets one line per problem to fix instead of a list of rows.
    """
    return (constraint_violations(staged).groupBy("export_file", "rule")
            .agg(F.count("*").alias("n_rows"), F.min("line_no").alias("first_line")))


"""Table-wide cleaning jobs over staged rows.

All of them are single projections of built-in expressions: no shuffle, no
Python, whole-stage code generation end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions import dates, json_repair, numbers
from orderstar.functions.sqltext import ident
from orderstar.functions.tokens import null_token_sql
from orderstar.schemas import EXPORT_COLUMNS


def null_tokens(df: DataFrame, columns: list[str] | None = None,
                tokens: list[str] | None = None) -> DataFrame:
    """Turn whole-cell missing-value tokens into nulls in ``columns``."""
    columns = EXPORT_COLUMNS if columns is None else columns
    wanted = set(columns)
    return df.select(*[
        F.expr(null_token_sql(ident(c), tokens)).alias(c) if c in wanted else F.col(c)
        for c in df.columns
    ])


PART_COLUMNS = ["_qs", "_ps", "_odc", "_ddc", "_jrep", "_jw", "_ja", "_jwr", "_jar"]


def with_parts(staged: DataFrame) -> DataFrame:
    """Staged rows plus the intermediate texts every cleaner starts from.

    Computing them once in their own projection keeps each generated
    function small enough for whole-stage code generation and lets the
    stripped numbers, date cores and repaired JSON be shared by all checks.
    """
    first = staged.select(
        "*",
        F.expr(numbers.stripped_sql(ident("quantity"))).alias("_qs"),
        F.expr(numbers.stripped_sql(ident("unit_price"))).alias("_ps"),
        F.expr(dates.date_core_sql(ident("order_date"))).alias("_odc"),
        F.expr(dates.date_core_sql(ident("delivery_date"))).alias("_ddc"),
        F.expr(json_repair.repaired_text_sql(ident("operational_data"))).alias("_jrep"),
    )
    out = first
    for step in json_repair.json_parts_sql(ident("operational_data"), "_jrep"):
        out = out.select("*", *[F.expr(v).alias(k) for k, v in step.items()])
    return out


def number_columns() -> dict:
    """Typed quantity and price plus the validity flags, over ``with_parts`` columns."""
    return {
        "quantity": F.expr(numbers.quantity_of("_qs")),
        "quantity_ok": F.expr(numbers.quantity_ok_of("_qs")),
        "unit_price": F.expr(numbers.price_of("_ps")),
        "price_ok": F.expr(numbers.price_ok_of("_ps")),
        "price_syntax_bad": F.expr(numbers.price_syntax_bad_of("_ps")),
        "price_overflow": F.expr(numbers.price_overflow_of("_ps")),
    }


def clean_numbers(staged: DataFrame) -> DataFrame:
    """Quantity and unit price parsed the loader's way, with validity flags."""
    n = number_columns()
    return with_parts(staged).select(
        "export_file", "line_no", n["quantity"].alias("quantity"), n["quantity_ok"].alias("quantity_ok"),
        n["unit_price"].alias("unit_price"), n["price_ok"].alias("price_ok"))


def date_columns(date_order: str = "DMY") -> dict:
    return {"order_date": F.expr(dates.date_of_core("_odc", date_order)),
            "delivery_date": F.expr(dates.date_of_core("_ddc", date_order))}


def clean_date_column(c: str, date_order: str = "DMY"):
    return F.expr(dates.clean_date_sql(ident(c), date_order))


def clean_dates(staged: DataFrame, date_order: str = "DMY") -> DataFrame:
    """Order and delivery dates parsed day-first; null for anything not a real date."""
    d = date_columns(date_order)
    return with_parts(staged).select("export_file", "line_no", d["order_date"].alias("order_date"),
                                     d["delivery_date"].alias("delivery_date"))


def json_column():
    """VARIANT over ``with_parts`` columns: ``{}``, the parsed value, or the corrupted-input object."""
    return F.expr(json_repair.repair_from_parts(ident("operational_data"), "_jrep"))


def json_state_column():
    return F.expr(json_repair.state_from_parts(ident("operational_data")))


def repaired_json_column(c: str = "operational_data"):
    return F.expr(json_repair.repair_json_sql(ident(c)))


def repair_operational_json(staged: DataFrame) -> DataFrame:
    """Operational JSON as repaired text, one row per staged row."""
    return with_parts(staged).select("export_file", "line_no",
                                     F.to_json(json_column()).alias("operational_data"))


def clean_staged_rows(staged: DataFrame, date_order: str = "DMY",
                      json_as_text: bool = True, keep_flags: bool = False) -> DataFrame:
    """Typed order rows from token-nulled staged text rows.

    Ids, names, region and rep pass through untouched; status is only
    lower-cased.  With ``keep_flags`` the individual number checks are kept
    for the constraint check.
    """
    n = number_columns()
    d = date_columns(date_order)
    op = json_column()
    cols = [
        "export_file", "line_no", "order_id", "client_id", "client_name",
        "product_id", "product_name",
        n["quantity"].alias("quantity"), n["unit_price"].alias("unit_price"),
        (n["quantity_ok"] & n["price_ok"]).alias("numbers_ok"),
        d["order_date"].alias("order_date"), d["delivery_date"].alias("delivery_date"),
        F.lower("status").alias("status"), "region", "sales_rep",
        (F.to_json(op) if json_as_text else op).alias("operational_data"),
    ]
    if keep_flags:
        cols += [n[k].alias(k) for k in ("quantity_ok", "price_ok", "price_syntax_bad", "price_overflow")]
    return with_parts(staged).select(*cols)


def flatten_operational_json(facts: DataFrame, column: str = "operational_data", is_text: bool = True,
                             leaves: list[str] | None = None, strict: bool = False) -> DataFrame:
    """``facts`` with the operational JSON's leaves as typed columns beside its own.

    A value that doesn't fit its leaf's type becomes null, or fails the query if ``strict``.

    The JSON (text or VARIANT) is parsed once for each row, in a projection
    of its own; the leaves only read the parsed value.
    """
    v = json_repair.strict_parse_sql(ident(column)) if is_text else ident(column)
    names = [n for n, _ in json_repair.OPERATIONAL_LEAVES] if leaves is None else leaves
    text = ident(column) if is_text else None
    leaf = json_repair.strict_leaf_sql if strict else json_repair.leaf_sql
    return (facts.withColumn("_parsed", F.expr(v))
            .select(*facts.columns, *[F.expr(leaf("_parsed", n, text)).alias(n) for n in names]))


def strict_view_failures(facts: DataFrame, column: str = "operational_data", is_text: bool = True) -> DataFrame:
    """``order_id, field, value`` for every JSON value on which the strict analytics view fails."""
    v = json_repair.strict_parse_sql(ident(column)) if is_text else ident(column)
    bad = F.array(*[F.struct(F.lit(c).alias("field"), F.expr(json_repair.untyped_leaf_sql("_parsed", c)).alias("value"))
                    for c in json_repair.TYPED_LEAVES])
    return (facts.select("order_id", F.expr(v).alias("_parsed"))
            .select("order_id", F.explode(F.filter(bad, lambda x: x["value"].isNotNull())).alias("bad"))
            .select("order_id", "bad.*"))


# Fields recovered from unrepairable operational JSON, as (output column, JSON name, type).
SALVAGED_FIELDS = [
    ("method", "method", "string"), ("priority", "priority", "int"),
    ("instructions", "instructions", "string"), ("fingerprint", "fingerprint", "string"),
    ("platform", "platform", "string"), ("version", "version", "string"),
    ("is_bulk", "is_bulk", "boolean"), ("is_international", "is_international", "boolean"),
]


def _salvage_pattern(name: str) -> str:
    value = '("([^"\\\\]*)"|([+-]?[0-9]+)(?![0-9.eE])|true|false)'
    return f'"{name}"\\s*:\\s*{value}'


def json_salvage(staged: DataFrame) -> DataFrame:
    """Complete fields recovered from operational JSON that cannot be repaired.

    For each field, the first ``"name": value`` in the repaired text whose
    value is complete (a closed string without escapes, an integer, true or
    false) gives the field; truncated JSON is never completed.
    """
    parts = with_parts(staged)
    broken = parts.where(json_state_column() == "corrupted")
    cols = []
    for out, name, kind in SALVAGED_FIELDS:
        pat = _salvage_pattern(name)
        whole = F.regexp_extract("_jrep", pat, 1)
        text = F.when(whole == "", F.lit(None)).when(whole.startswith('"'), F.regexp_extract("_jrep", pat, 2)) \
            .otherwise(whole)
        if kind == "int":
            text = text.try_cast("int")
        elif kind == "boolean":
            text = F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)
        cols.append(text.alias(out))
    return broken.select("export_file", "line_no", *cols)

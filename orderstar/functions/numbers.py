"""Quantity and price cleaning, the way the loader reads numbers.

Every character other than a digit or a dot is deleted first, so ``-5`` is 5,
``12,50`` is 1250 and ``7e0`` is 70.  What is left must be digits with at most
one dot and at least one digit.  Rounding is half up, done by one cast to a
decimal of the target scale (a cast to int would truncate).

The ``*_of`` builders take the stripped text ``s`` (null when the input is
null), so a job strips once and reuses the column; the ``*_sql`` builders
take the raw text and are self-contained, for SQL functions.
"""

from __future__ import annotations

from orderstar.schemas import NULL_TOKENS

MAX_INT = 2147483647
PRICE_LIMIT = "100000000"  # DECIMAL(10,2) holds values below this

_NUMBER_SHAPE = "^([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def stripped_sql(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9.]', '')"


def is_empty_of(s: str) -> str:
    """Null input, or nothing left after stripping: a valid missing value."""
    return f"coalesce({s} = '', true)"


def is_number_of(s: str) -> str:
    return f"coalesce({s} RLIKE '{_NUMBER_SHAPE}', false)"


def _qty(s: str) -> str:
    return f"try_cast({s} AS DECIMAL(38,0))"


def _price(s: str) -> str:
    return f"try_cast({s} AS DECIMAL(38,2))"


def quantity_ok_of(s: str) -> str:
    return f"({is_empty_of(s)} OR ({is_number_of(s)} AND coalesce({_qty(s)} <= {MAX_INT}, false)))"


def quantity_of(s: str) -> str:
    return f"CASE WHEN {is_number_of(s)} AND {_qty(s)} <= {MAX_INT} THEN CAST({_qty(s)} AS INT) END"


def price_overflow_of(s: str) -> str:
    """A well-formed price that does not fit DECIMAL(10,2) once rounded."""
    return f"({is_number_of(s)} AND coalesce({_price(s)} >= {PRICE_LIMIT}, true))"


def price_syntax_bad_of(s: str) -> str:
    """Something is left after stripping, but it is not a number."""
    return f"(NOT {is_empty_of(s)} AND NOT {is_number_of(s)})"


def price_ok_of(s: str) -> str:
    return f"({is_empty_of(s)} OR ({is_number_of(s)} AND coalesce({_price(s)} < {PRICE_LIMIT}, false)))"


def price_of(s: str) -> str:
    return (f"CASE WHEN {is_number_of(s)} AND {_price(s)} < {PRICE_LIMIT} "
            f"THEN CAST({_price(s)} AS DECIMAL(10,2)) END")


def quantity_sql(x: str) -> str:
    return quantity_of(stripped_sql(x))


def quantity_ok_sql(x: str) -> str:
    return quantity_ok_of(stripped_sql(x))


def price_sql(x: str) -> str:
    return price_of(stripped_sql(x))


def price_ok_sql(x: str) -> str:
    return price_ok_of(stripped_sql(x))


def price_overflow_sql(x: str) -> str:
    return price_overflow_of(stripped_sql(x))


def price_syntax_bad_sql(x: str) -> str:
    return price_syntax_bad_of(stripped_sql(x))


# ---- reference SQL (DuckDB dialect) over the stored tables, used as a test oracle ----

def duck_number_sql(c: str) -> dict[str, str]:
    s = f"regexp_replace({c}, '[^0-9.]', '', 'g')"
    empty = f"({c} IS NULL OR {s} = '')"
    shape = f"coalesce(regexp_full_match({s}, '[0-9]+[.]?[0-9]*|[.][0-9]+'), false)"
    q = f"TRY_CAST({s} AS DECIMAL(38,0))"
    p = f"TRY_CAST({s} AS DECIMAL(38,2))"
    return {
        "quantity": f"CASE WHEN {shape} AND {q} <= {MAX_INT} THEN CAST({q} AS INTEGER) END",
        "quantity_ok": f"({empty} OR ({shape} AND coalesce({q} <= {MAX_INT}, false)))",
        "unit_price": f"CASE WHEN {shape} AND {p} < {PRICE_LIMIT} THEN CAST({p} AS DECIMAL(10,2)) END",
        "price_ok": f"({empty} OR ({shape} AND coalesce({p} < {PRICE_LIMIT}, false)))",
    }


def _clean_numbers_sql() -> str:
    q = duck_number_sql("quantity")
    p = duck_number_sql("unit_price")
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    nulled = ", ".join(f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}"
                       for c in ("quantity", "unit_price"))
    return (f"SELECT export_file, line_no, {q['quantity']} AS quantity, {q['quantity_ok']} AS quantity_ok, "
            f"{p['unit_price']} AS unit_price, {p['price_ok']} AS price_ok "
            f"FROM (SELECT export_file, line_no, {nulled} FROM staging_orders)")


CLEAN_NUMBERS_SQL = _clean_numbers_sql()

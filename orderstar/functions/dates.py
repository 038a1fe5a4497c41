"""Mixed-format date cleaning, day first by default.

The text is trimmed, a trailing time of day (space or ``T``, then ``hh:mm``
with optional seconds and fraction) is dropped, and the rest must match one
whole pattern.  Components are then assembled as ``yyyy-MM-dd`` and parsed
strictly, so an impossible day such as 31/02 gives null.  Spark's bare cast is
avoided on purpose: it accepts ``2022`` and ``2022-06-11 junk``.
"""

from __future__ import annotations

from orderstar.functions.sqltext import lit
from orderstar.schemas import NULL_TOKENS

# English month abbreviations and full names, as date patterns MMM and MMMM read them.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]
MONTH_NAMES = ["january", "february", "march", "april", "may", "june",
               "july", "august", "september", "october", "november", "december"]

_TIME_SUFFIX = "[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?$"

# Numeric shapes rewritten to year-month-day, as (shape, replacement).
_NUMERIC_DAY_FIRST = [
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$2-$1"),   # d/M/yyyy
    ("^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", "$3-$2-$1"),   # d-M-yyyy
    ("^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", "$1-$2-$3"),   # yyyy/M/d
    ("^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3"),         # yyyyMMdd
]
_NUMERIC_MONTH_FIRST = [
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$1-$2"),   # M/d/yyyy
    ("^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", "$3-$1-$2"),   # M-d-yyyy
    ("^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", "$1-$2-$3"),
    ("^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3"),
]
# Shapes with a month name, as (shape, year group, day group, names allowed).
_NAMED = [
    ("^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$", 3, 1, "abbr"),   # d-MMM-yyyy
    ("^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$", 3, 2, "abbr"),  # MMM d, yyyy
    ("^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$", 3, 2, "full"),    # MMMM d, yyyy
]
# Anything that is not year-month-day with a non-zero four-digit year becomes "x".
_NOT_YMD = "(?s)^(?!(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$).*$"


def _month_map(names: list[str]) -> str:
    pairs = ", ".join(f"{lit(n)}, {i + 1}" for i, n in enumerate(names))
    return f"map({pairs})"


def date_core_sql(x: str) -> str:
    """The text with surrounding white space and a trailing time removed."""
    trimmed = f"regexp_replace({x}, '^\\\\s+|\\\\s+$', '')"
    return f"regexp_replace({trimmed}, '{_TIME_SUFFIX}', '')"


def clean_date_sql(x: str, date_order: str = "DMY") -> str:
    """DATE from mixed-format text; null when no pattern matches a real date."""
    return date_of_core(date_core_sql(x), date_order)


def _ymd_text(t: str, date_order: str) -> str:
    """The core text rewritten as year-month-day when it has a known shape."""
    numeric = _NUMERIC_DAY_FIRST if date_order.upper() == "DMY" else _NUMERIC_MONTH_FIRST
    out = t
    for shape, repl in numeric:  # the shapes are disjoint, so the order of rewrites is free
        out = f"regexp_replace({out}, '{shape}', '{repl}')"
    word = f"lower(regexp_extract({t}, '[A-Za-z]+', 0))"
    branches = []
    for shape, gy, gd, kind in _NAMED:
        names = MONTH_ABBREVIATIONS if kind == "abbr" else MONTH_NAMES
        month = f"try_element_at({_month_map(names)}, {word})"
        branches.append(
            f"WHEN {t} RLIKE '{shape}' THEN concat(regexp_extract({t}, '{shape}', {gy}), '-', "
            f"{month}, '-', regexp_extract({t}, '{shape}', {gd}))")
    return f"CASE {' '.join(branches)} ELSE {out} END"


def date_of_core(t: str, date_order: str = "DMY") -> str:
    """DATE from text already trimmed and stripped of a time (see ``date_core_sql``).

    Every accepted shape is rewritten to ``yyyy-M-d`` and parsed strictly
    once, which keeps the generated code small.
    """
    guarded = f"regexp_replace({_ymd_text(t, date_order)}, '{_NOT_YMD}', 'x')"
    # most exports write ISO dates: parse those directly, rewrite the rest
    iso = f"{t} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' AND NOT startswith({t}, '0000')"
    return f"CASE WHEN {iso} THEN try_to_date({t}, 'yyyy-MM-dd') ELSE try_to_date({guarded}, 'yyyy-M-d') END"


def is_iso_date_text_sql(x: str) -> str:
    """The text is exactly yyyy-MM-dd."""
    return f"coalesce({x} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$', false)"


# ---- reference SQL (DuckDB dialect) over the stored tables, used as a test oracle ----

def duck_date_sql(x: str) -> str:
    t = (f"regexp_replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), "
         f"'[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?$', '')")
    abbr = "[" + ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS) + "]"
    full = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "]"
    word = f"lower(regexp_extract({t}, '[A-Za-z]+', 0))"

    def named(shape: str, gy: int, gd: int, names: str) -> str:
        return (f"WHEN regexp_full_match({t}, '{shape}') THEN regexp_extract({t}, '{shape}', {gy}) || '-' || "
                f"CAST(nullif(list_position({names}, {word}), 0) AS VARCHAR) || '-' || "
                f"regexp_extract({t}, '{shape}', {gd})")

    ymd = (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN {t} "
           f"WHEN regexp_full_match({t}, '([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})') "
           f"THEN regexp_replace({t}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', '\\3-\\2-\\1') "
           f"WHEN regexp_full_match({t}, '([0-9]{{1,2}})-([0-9]{{1,2}})-([0-9]{{4}})') "
           f"THEN regexp_replace({t}, '^([0-9]{{1,2}})-([0-9]{{1,2}})-([0-9]{{4}})$', '\\3-\\2-\\1') "
           + named("([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})", 3, 1, abbr) + " "
           f"WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN replace({t}, '/', '-') "
           f"WHEN regexp_full_match({t}, '[0-9]{{8}}') "
           f"THEN substr({t}, 1, 4) || '-' || substr({t}, 5, 2) || '-' || substr({t}, 7, 2) "
           + named("([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})", 3, 2, abbr) + " "
           + named("([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})", 3, 2, full) + " END")
    parts = f"string_split({ymd}, '-')"
    text = f"{parts}[1] || '-' || lpad({parts}[2], 2, '0') || '-' || lpad({parts}[3], 2, '0')"
    return f"CASE WHEN {parts}[1] <> '0000' THEN TRY_CAST({text} AS DATE) END"


def _clean_dates_sql() -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    nulled = ", ".join(f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}"
                       for c in ("order_date", "delivery_date"))
    return (f"SELECT export_file, line_no, {duck_date_sql('order_date')} AS order_date, "
            f"{duck_date_sql('delivery_date')} AS delivery_date "
            f"FROM (SELECT export_file, line_no, {nulled} FROM staging_orders)")


CLEAN_DATES_SQL = _clean_dates_sql()

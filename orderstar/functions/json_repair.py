"""Operational JSON: repair, strict validation, and typed leaves.

Validity is strict: exactly one JSON value with double-quoted strings and
optional surrounding white space.  Spark's JSON parser stops after the first
value and ignores what follows, so a text ``x`` counts as valid only when both
``[x]`` and ``{"v":x}`` parse; any trailing text or second value breaks one of
the two.  Duplicate keys keep the last value (see ``config.SESSION_SETTINGS``).

Repair undoes CSV-style quoting only when the text is not already valid:
strip one pair of outer double quotes, then turn ``""`` into ``"``, then
``\\"`` into ``"``.  Text that still does not parse becomes an error object
``{raw_error, clean_attempt, corrupted: true}`` so the order still loads.
"""

from __future__ import annotations

from orderstar.functions.sqltext import in_list
from orderstar.schemas import NULL_TOKENS


def _wrapped(x: str) -> str:
    return f"""try_parse_json(concat('{{"v":', {x}, '}}'))"""


def is_valid_json_sql(x: str) -> str:
    return (f"(try_parse_json(concat('[', {x}, ']')) IS NOT NULL "
            f"AND {_wrapped(x)} IS NOT NULL)")


def strict_parse_sql(x: str) -> str:
    """VARIANT of the text when it is one valid JSON value, else null."""
    return f"CASE WHEN {is_valid_json_sql(x)} THEN try_variant_get({_wrapped(x)}, '$.v') END"


def repaired_text_sql(x: str) -> str:
    unwrapped = (f"CASE WHEN length({x}) >= 2 AND startswith({x}, '\"') AND endswith({x}, '\"') "
                 f"THEN substr({x}, 2, length({x}) - 2) ELSE {x} END")
    return f"replace(replace({unwrapped}, '\"\"', '\"'), '\\\\\"', '\"')"


def json_state_sql(x: str, rep: str | None = None) -> str:
    """'missing', 'valid', 'repaired' or 'corrupted' for a token-nulled text.

    ``rep`` may name a column already holding ``repaired_text_sql(x)``.
    """
    rep = rep or repaired_text_sql(x)
    return (f"CASE WHEN {x} IS NULL THEN 'missing' "
            f"WHEN NOT startswith({x}, '\"') AND {is_valid_json_sql(x)} THEN 'valid' "
            f"WHEN {is_valid_json_sql(rep)} THEN 'repaired' ELSE 'corrupted' END")


def repair_json_sql(x: str, rep: str | None = None) -> str:
    """VARIANT: ``{}`` for missing input, the parsed value, or the error object."""
    rep = rep or repaired_text_sql(x)
    return (f"CASE WHEN {x} IS NULL THEN parse_json('{{}}') "
            f"WHEN NOT startswith({x}, '\"') AND {is_valid_json_sql(x)} THEN {strict_parse_sql(x)} "
            f"WHEN {is_valid_json_sql(rep)} THEN {strict_parse_sql(rep)} "
            f"ELSE to_variant_object(named_struct('raw_error', {x}, 'clean_attempt', {rep}, "
            f"'corrupted', true)) END")


def fix_json_any_text_sql(x: str) -> str:
    """The repair for any text column: null tokens count as missing."""
    nulled = f"CASE WHEN {x} IN {in_list(NULL_TOKENS)} THEN NULL ELSE {x} END"
    return repair_json_sql(nulled)


# Leaves of the usual operational JSON shape, as (output column, JSON path).
OPERATIONAL_LEAVES = [
    ("shipping_method", "$.shipping.method"),
    ("shipping_priority", "$.shipping.priority"),
    ("shipping_instructions", "$.shipping.instructions"),
    ("device_fingerprint", "$.device.fingerprint"),
    ("device_platform", "$.device.platform"),
    ("device_version", "$.device.version"),
    ("is_bulk", "$.flags.is_bulk"),
    ("is_international", "$.flags.is_international"),
]

# Spellings read as true or false, compared ignoring case and surrounding white space.
TRUE_SPELLINGS = ["true", "t", "tr", "tru", "yes", "ye", "y", "on", "1"]
FALSE_SPELLINGS = ["false", "f", "fa", "fal", "fals", "no", "n", "off", "of", "0"]


def leaf_text_sql(v: str, path: str) -> str:
    """A leaf as text: a string's characters, any other value's JSON text."""
    return f"try_variant_get({v}, '{path}', 'string')"


def text_to_int_sql(t: str) -> str:
    """Optionally signed digits, trimmed, within 32 bits; else null."""
    digits = f"regexp_extract({t}, '^\\\\s*([+-]?[0-9]+)\\\\s*$', 1)"
    return f"try_cast(nullif({digits}, '') AS INT)"


def text_to_bool_sql(t: str) -> str:
    norm = f"lower(regexp_replace({t}, '^\\\\s+|\\\\s+$', ''))"
    return (f"CASE WHEN {norm} IN {in_list(TRUE_SPELLINGS)} THEN true "
            f"WHEN {norm} IN {in_list(FALSE_SPELLINGS)} THEN false END")


# The usual shape with every leaf as text, which keeps a number as it was written.
_LEAF_TEXTS = ("STRUCT<shipping: STRUCT<method: STRING, priority: STRING, instructions: STRING>, "
               "device: STRUCT<fingerprint: STRING, platform: STRING, version: STRING>, "
               "flags: STRUCT<is_bulk: STRING, is_international: STRING>>")


# Leaves that the analytics view types; the others are text.
TYPED_LEAVES = ["shipping_priority", "is_bulk", "is_international"]


def untyped_leaf_sql(v: str, column: str) -> str:
    """The text of a typed leaf whose value doesn't fit its type, else null; a missing leaf and JSON null fit."""
    return f"CASE WHEN {leaf_sql(v, column)} IS NULL THEN {leaf_text_sql(v, dict(OPERATIONAL_LEAVES)[column])} END"


def strict_leaf_sql(v: str, column: str, json_text: str | None = None) -> str:
    """``leaf_sql`` that fails on a value that doesn't fit the leaf's type."""
    typed = leaf_sql(v, column, json_text)
    if column not in TYPED_LEAVES:
        return typed
    bad = untyped_leaf_sql(v, column)
    return f"CASE WHEN {bad} IS NULL THEN {typed} ELSE raise_error(concat('{column}: ', {bad})) END"


def leaf_sql(v: str, column: str, json_text: str | None = None) -> str:
    """Typed leaf ``column`` of a VARIANT expression ``v``.

    With ``json_text``, the text ``v`` was parsed from, a number with a fraction
    comes back as it was written (``1.50``).

    Numbers are typed from their JSON text: a variant drops trailing zeros
    (``2.0`` reads back as ``2``), so only leaves stored as integers or
    strings can give an integer or a flag.
    """
    path = dict(OPERATIONAL_LEAVES)[column]
    text = leaf_text_sql(v, path)
    kind = f"schema_of_variant(try_variant_get({v}, '{path}'))"
    if column == "shipping_priority":
        return f"CASE WHEN {kind} IN ('BIGINT', 'STRING') THEN {text_to_int_sql(text)} END"
    if column in ("is_bulk", "is_international"):
        return f"CASE WHEN {kind} IN ('BIGINT', 'STRING', 'BOOLEAN') THEN {text_to_bool_sql(text)} END"
    if json_text:
        # the JSON reader shortens 1.50, so the number is looked up in the text: after its name, with its value
        number = f"regexp_extract_all({json_text}, '\"{path.rsplit('.', 1)[1]}\"\\\\s*:\\\\s*(-?[0-9][0-9.eE+-]*)', 1)"
        written = (f"coalesce(try_element_at(filter({number}, n -> try_cast(n AS DOUBLE) = try_cast({text} AS DOUBLE)), -1), "
                   f"from_json({json_text}, '{_LEAF_TEXTS}').{path[2:]})")
        return f"CASE WHEN {kind} LIKE 'DECIMAL%' OR {kind} = 'DOUBLE' THEN {written} ELSE {text} END"
    return text


def json_parts_sql(x: str, rep: str) -> list[dict[str, str]]:
    """Parses a job computes once per row, as successive projections.

    The wrapped value and array check of the raw text ``x``; the repaired
    text ``rep`` (a column name) is parsed only when the raw text is not
    valid, so most rows cost two parses, not four.
    """
    raw_ok = f"(NOT startswith({x}, '\"') AND _ja AND _jw IS NOT NULL)"
    return [
        {"_jw": _wrapped(x)},
        {"_ja": f"(_jw IS NOT NULL AND try_parse_json(concat('[', {x}, ']')) IS NOT NULL)"},
        {"_jwr": f"CASE WHEN {x} IS NOT NULL AND NOT {raw_ok} THEN {_wrapped(rep)} END"},
        {"_jar": f"(_jwr IS NOT NULL AND try_parse_json(concat('[', {rep}, ']')) IS NOT NULL)"},
    ]


def _raw_ok(x: str) -> str:
    return f"(NOT startswith({x}, '\"') AND _ja AND _jw IS NOT NULL)"


def repair_from_parts(x: str, rep: str) -> str:
    """``repair_json_sql`` over the columns of ``json_parts_sql``."""
    return (f"CASE WHEN {x} IS NULL THEN parse_json('{{}}') "
            f"WHEN {_raw_ok(x)} THEN try_variant_get(_jw, '$.v') "
            f"WHEN _jar AND _jwr IS NOT NULL THEN try_variant_get(_jwr, '$.v') "
            f"ELSE to_variant_object(named_struct('raw_error', {x}, 'clean_attempt', {rep}, "
            f"'corrupted', true)) END")


def state_from_parts(x: str) -> str:
    """``json_state_sql`` over the columns of ``json_parts_sql``."""
    return (f"CASE WHEN {x} IS NULL THEN 'missing' WHEN {_raw_ok(x)} THEN 'valid' "
            f"WHEN _jar AND _jwr IS NOT NULL THEN 'repaired' ELSE 'corrupted' END")

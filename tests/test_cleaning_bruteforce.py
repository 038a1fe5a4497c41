"""Cleaning jobs against plain-Python readings of the same rules, row by row over real staged data."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from orderstar import jobs

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]
ABBR = {m[:3]: i + 1 for i, m in enumerate(MONTHS)}
FULL = {m: i + 1 for i, m in enumerate(MONTHS)}


def py_date(text):
    if text is None:
        return None
    t = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", text)
    t = re.sub(r"[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$", "", t)
    shapes = [
        (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", lambda g: (g[0], g[1], g[2])),
        (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", lambda g: (g[2], g[1], g[0])),
        (r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", lambda g: (g[2], g[1], g[0])),
        (r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})", lambda g: (g[2], ABBR.get(g[1].lower()), g[0])),
        (r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", lambda g: (g[0], g[1], g[2])),
        (r"([0-9]{4})([0-9]{2})([0-9]{2})", lambda g: (g[0], g[1], g[2])),
        (r"([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})", lambda g: (g[2], ABBR.get(g[0].lower()), g[1])),
        (r"([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})", lambda g: (g[2], FULL.get(g[0].lower()), g[1])),
    ]
    for shape, pick in shapes:
        m = re.fullmatch(shape, t)
        if m:
            y, mo, d = pick(m.groups())
            try:
                return dt.date(int(y), int(mo), int(d)) if mo is not None else None
            except ValueError:
                return None
    return None


def py_number(text, scale):
    if text is None:
        return None, True
    s = re.sub(r"[^0-9.]", "", text)
    if s == "":
        return None, True
    if not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", s):
        return None, False
    v = Decimal(s).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    limit = Decimal(2147483647) if scale == 0 else Decimal("99999999.99")
    if v > limit:
        return None, False
    return (int(v) if scale == 0 else v), True


def _no_constants(_):
    raise ValueError("not JSON")


def py_json_value(text):
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return False, None


def py_repair(text):
    if text is None:
        return {}
    ok, v = py_json_value(text)
    if ok and not text.startswith('"'):
        return v
    t = text[1:-1] if len(text) >= 2 and text.startswith('"') and text.endswith('"') else text
    t = t.replace('""', '"').replace('\\"', '"')
    ok, v = py_json_value(t)
    if ok:
        return v
    return {"raw_error": text, "clean_attempt": t, "corrupted": True}


def _canon(v):
    if isinstance(v, float) and v == int(v) and abs(v) < 1e15:
        return int(v)
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon(x) for x in v]
    return v


@pytest.fixture(scope="module")
def staged_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return folder, {(r.export_file, r.line_no): r for r in jobs.null_tokens(spark, folder).collect()}


def test_dates_match_python(spark, staged_rows):
    folder, rows = staged_rows
    for r in jobs.clean_dates(spark, folder).collect():
        src = rows[(r.export_file, r.line_no)]
        assert r.order_date == py_date(src.order_date), src.order_date
        assert r.delivery_date == py_date(src.delivery_date), src.delivery_date


def test_numbers_match_python(spark, staged_rows):
    folder, rows = staged_rows
    for r in jobs.clean_numbers(spark, folder).collect():
        src = rows[(r.export_file, r.line_no)]
        assert (r.quantity, r.quantity_ok) == py_number(src.quantity, 0), src.quantity
        assert (r.unit_price, r.price_ok) == py_number(src.unit_price, 2), src.unit_price


def test_json_matches_python(spark, staged_rows):
    folder, rows = staged_rows
    for r in jobs.repair_operational_json(spark, folder).collect():
        src = rows[(r.export_file, r.line_no)]
        want = _canon(py_repair(src.operational_data))
        assert _canon(json.loads(r.operational_data)) == want, src.operational_data


LEAVES = [("shipping", "method"), ("shipping", "priority"), ("shipping", "instructions"),
          ("device", "fingerprint"), ("device", "platform"), ("device", "version"),
          ("flags", "is_bulk"), ("flags", "is_international")]
TRUE = {"true", "t", "tr", "tru", "yes", "ye", "y", "on", "1"}
FALSE = {"false", "f", "fa", "fal", "fals", "no", "n", "off", "of", "0"}


def py_leaves(text):
    ok, v = py_json_value(text) if text is not None else (False, None)
    out = []
    for outer, inner in LEAVES:
        leaf = None
        if ok and isinstance(v, dict) and isinstance(v.get(outer), dict) and inner in v[outer]:
            x = v[outer][inner]
            if x is None:
                leaf = None
            elif isinstance(x, str):
                leaf = x
            else:
                leaf = json.dumps(x, separators=(",", ":"))
        out.append(leaf)
    pr = out[1]
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", pr) if pr is not None else None
    out[1] = int(m.group(1)) if m and -2**31 <= int(m.group(1)) < 2**31 else None
    for i in (6, 7):
        t = out[i].strip().lower() if out[i] is not None else None
        out[i] = True if t in TRUE else False if t in FALSE else None
    return tuple(out)


def test_flatten_matches_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    facts = {r.order_id: r.operational_data for r in jobs.read_table(spark, folder, "order_facts").collect()}
    for r in jobs.flatten_operational_json(spark, folder).collect():
        assert tuple(r)[1:] == py_leaves(facts[r.order_id]), facts[r.order_id]

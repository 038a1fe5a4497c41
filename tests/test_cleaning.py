"""Cleaning rules on hand-made values, including odd and hostile ones."""

from decimal import Decimal
import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderstar.functions import dates, numbers
from orderstar.operators import cleaning
from orderstar.functions.registry import register_cleaning_functions

D = dt.date

DATE_CASES = [
    ("2022-06-11", D(2022, 6, 11)), ("2022-06-11 00:00:00", D(2022, 6, 11)),
    ("2022-06-11T08:30:00", D(2022, 6, 11)), ("2022-06-11 08:30:00.123", D(2022, 6, 11)),
    ("2022/06/11", D(2022, 6, 11)), ("20220611", D(2022, 6, 11)),
    ("18/07/2023", D(2023, 7, 18)), ("5/7/2023", D(2023, 7, 5)), ("07/18/2023", None),
    ("18-07-2023", D(2023, 7, 18)), ("18-NOV-2022", D(2022, 11, 18)), ("18-nov-2022", D(2022, 11, 18)),
    ("Nov 18, 2022", D(2022, 11, 18)), ("November 18, 2022", D(2022, 11, 18)),
    ("NOVEMBER 18, 2022", D(2022, 11, 18)), ("Sept 18, 2022", None),
    ("31/02/2023", None), ("29/02/2024", D(2024, 2, 29)), ("2022-06-11 junk", None),
    ("  2022-06-11  ", D(2022, 6, 11)), ("11/06/22", None), ("today", None), ("2022", None),
    ("0000-01-01", None), ("12022-01-01", None), (None, None),
]


def test_dates(spark):
    df = spark.createDataFrame([(x,) for x, _ in DATE_CASES], "x string")
    got = df.select(F.expr(dates.clean_date_sql("x")).alias("d")).collect()
    assert [r.d for r in got] == [e for _, e in DATE_CASES]


def test_dates_month_first_option(spark):
    df = spark.createDataFrame([("5/7/2023",), ("07/18/2023",)], "x string")
    got = [r.d for r in df.select(F.expr(dates.clean_date_sql("x", "MDY")).alias("d")).collect()]
    assert got == [D(2023, 5, 7), D(2023, 7, 18)]


NUMBER_CASES = [
    # text, quantity, quantity_ok, price, price_ok
    ("413.0", 413, True, Decimal("413.00"), True),
    ("2.5", 3, True, Decimal("2.50"), True),
    ("-5", 5, True, Decimal("5.00"), True),
    ("12 units", 12, True, Decimal("12.00"), True),
    ("1e3", 13, True, Decimal("13.00"), True),
    ("7e0", 70, True, Decimal("70.00"), True),
    ("1.2.3", None, False, None, False),
    ("2147483648", None, False, None, False),
    ("2147483647", 2147483647, True, None, False),
    ("$8651.03", 8651, True, Decimal("8651.03"), True),
    ("1,234.50", 1235, True, Decimal("1234.50"), True),
    ("12,50", 1250, True, Decimal("1250.00"), True),
    ("1.005", 1, True, Decimal("1.01"), True),
    (".", None, False, None, False),
    (".5", 1, True, Decimal("0.50"), True),
    ("5.", 5, True, Decimal("5.00"), True),
    ("99999999.995", 100000000, True, None, False),
    ("abc", None, True, None, True),
    (None, None, True, None, True),
]


def test_numbers(spark):
    df = spark.createDataFrame([(x,) for x, *_ in NUMBER_CASES], "x string")
    got = df.select(
        F.expr(numbers.quantity_sql("x")), F.expr(numbers.quantity_ok_sql("x")),
        F.expr(numbers.price_sql("x")), F.expr(numbers.price_ok_sql("x"))).collect()
    for (text, q, qok, p, pok), row in zip(NUMBER_CASES, got):
        assert tuple(row) == (q, qok, p, pok), text


def test_price_overflow_is_not_a_syntax_error(spark):
    df = spark.createDataFrame([("99999999.995",), ("1.2.3",), ("",)], "x string")
    got = df.select(F.expr(numbers.price_overflow_sql("x")), F.expr(numbers.price_syntax_bad_sql("x"))).collect()
    assert [tuple(r) for r in got] == [(True, False), (False, True), (False, False)]


# Made-up operational JSON texts, several deliberately damaged, for the test.
JSON_CASES = [
    (None, {}), ('{"a": 1}', {"a": 1}), ('{"a": ""}', {"a": ""}), ('{"a": "x\\"y"}', {"a": 'x"y'}),
    ('"{""a"": 1}"', {"a": 1}), ('{\\"a\\": 1}', {"a": 1}), ('"{\\"a\\": 1}"', {"a": 1}),
    ('{"a":1,"a":2}', {"a": 2}), ("[1]", [1]), (' {"a": 1} ', {"a": 1}),
]
CORRUPT = ['{"a": {"b": 2', '{"a":1} junk', '{"a":1}}', '{"a":1}]', '{"a":1},{"b":2}', "{'a':1}", '"', "NaN"]


def _json_rows(spark, texts):
    from tests.helpers import staged_rows
    return staged_rows(spark, [("f", i) + (None,) * 12 + (t,) for i, t in enumerate(texts)])


def test_json_repair(spark):
    import json
    df = _json_rows(spark, [x for x, _ in JSON_CASES])
    got = cleaning.repair_operational_json(df).orderBy("line_no").collect()
    assert [json.loads(r.operational_data) for r in got] == [e for _, e in JSON_CASES]


def test_json_corrupted_envelope(spark):
    import json
    df = _json_rows(spark, CORRUPT)
    got = cleaning.repair_operational_json(df).orderBy("line_no").collect()
    for raw, row in zip(CORRUPT, got):
        obj = json.loads(row.operational_data)
        assert obj["corrupted"] is True and obj["raw_error"] == raw, raw


def test_flatten_leaves(spark):
    rows = [('{"shipping":{"method":"air","priority":" 7 ","instructions":null},'
             '"device":{"platform":["a"],"fingerprint":"x"},"flags":{"is_bulk":"Yes","is_international":0}}',),
            ('{"shipping":"flat"}',), ("not json",), ('{"shipping":{"priority":2.5},"flags":{"is_bulk":"maybe"}}',),
            ('{"shipping":{"priority":2.0},"flags":{"is_bulk":1.0,"is_international":1}}',)]
    df = spark.createDataFrame(rows, "operational_data string")
    got = cleaning.flatten_operational_json(df).drop(*df.columns).collect()
    assert tuple(got[0]) == ("air", 7, None, "x", '["a"]', None, True, False)
    assert all(v is None for v in got[1]) and all(v is None for v in got[2])
    assert got[3].shipping_priority is None and got[3].is_bulk is None
    assert (got[4].shipping_priority, got[4].is_bulk, got[4].is_international) == (None, None, True)


def test_flatten_keeps_numbers_as_written(spark):
    rows = [('{"shipping":{"method":1.50,"instructions":-0.10},"device":{"platform":1e3,"version" : 10.0}}',),
            ('{"device":{"version":3.0,"version":2.500},"meta":{"version":7.0}}',)]
    got = cleaning.flatten_operational_json(spark.createDataFrame(rows, "operational_data string")).collect()
    assert (got[0].shipping_method, got[0].shipping_instructions, got[0].device_platform,
            got[0].device_version) == ("1.50", "-0.10", "1e3", "10.0")
    assert got[1].device_version == "2.500"


def test_null_tokens_are_exact(spark):
    from tests.helpers import staged_rows
    row = ("f", 1, "None", " None", "NONE", "  ", "", "N/A", "nan", "NaN", "-nan", "NULL", "NA", "#N/A N/A", "x")
    got = cleaning.null_tokens(staged_rows(spark, [row])).collect()[0]
    assert tuple(got)[2:] == (None, " None", "NONE", "  ", None, None, None, None, None, None, None, None, "x")


def test_sql_functions(spark):
    register_cleaning_functions(spark)
    row = spark.sql("SELECT clean_date('5/7/2023') d, to_json(fix_json('None')) j, "
                    "to_json(fix_json('\"{\"\"a\"\": 1}\"')) k, clean_quantity('2.5') q, "
                    "clean_price('$1,234.50') p").collect()[0]
    assert (row.d, row.j, row.k, row.q, row.p) == (D(2023, 7, 5), "{}", '{"a":1}', 3, Decimal("1234.50"))

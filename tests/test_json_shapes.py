"""The inventory of JSON shapes and the strict view, against plain readings of made-up values."""

import json
import os
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from orderstar import jobs
from orderstar.operators.analytics import orders_analytics
from orderstar.operators.cleaning import flatten_operational_json, strict_view_failures
from orderstar.operators.json_shapes import json_shape_inventory
from orderstar.schemas import STAGED_SCHEMA
from orderstar.sources.tables import read_table

TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _paths(value, path="$"):
    yield path, TYPES[type(value)]
    for key, inner in value.items() if isinstance(value, dict) else ((None, x) for x in value) if isinstance(value, list) else ():
        yield from _paths(inner, f"{path}[]" if key is None else f"{path}.{key}")


def _plain(rows):
    found = defaultdict(list)
    for file, text in rows:
        for place in set(_paths(json.loads(text or "{}"))):
            found[place].append(file)
    return {(*place, len(files), min(files), max(files)) for place, files in found.items()}


def test_inventory_equals_a_plain_walk(spark):
    texts = ['{"shipping": {"method": "air", "priority": 1}}', '{"shipping": {"method": "sea", "priority": 2.5}}', '{"shipping": {"priority": "high"}}',
             '{"a": [1, "x", {"b": null}, [true]], "a.b": 1, "ARRAY": {}}', "[]", "[[], {}]", "3", '"text"', "null", None, '{"é k": false}', '{"shipping": null}']
    rows = [(f"d/x_202401{i % 9 + 10}.csv", t) for i, t in enumerate(texts * 3)]
    frame = spark.createDataFrame([(f, i, *[None] * 12, t) for i, (f, t) in enumerate(rows)] + [("d/x_20240110.csv", 99, *[None] * 12, '{"cut": "of')], STAGED_SCHEMA)
    got = json_shape_inventory(frame).collect()
    # the text is unquoted before it is read, so it is no JSON
    want = _plain([r for r in rows if r[1] != '"text"'])
    assert {tuple(r)[:5] for r in got} == want
    assert {(r.path, r.json_type) for r in got if r.documented} == {
        ("$", "object"), ("$.shipping", "object"), ("$.shipping.method", "string"), ("$.shipping.priority", "number")}


def test_inventory_counts_every_readable_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    roots = jobs.json_shape_inventory(spark, folder).where("path = '$'").groupBy().sum("n_rows").first()[0]
    states = jobs.staged(spark, folder)
    corrupted = jobs.cleaning.with_parts(states).where(jobs.cleaning.json_state_column() == "corrupted").count()
    assert roots == states.count() - corrupted


def test_strict_view_fails_exactly_on_the_listed_values(spark, data_dir):
    leaf = '{{"shipping": {{"priority": {}}}, "flags": {{"is_bulk": {}}}}}'
    values = {"a": ('"high"', "true"), "b": ("2.7", '"maybe"'), "c": ("null", '""'), "d": ('" 7 "', '"on"'), "e": ("3", "null")}
    facts = spark.createDataFrame([(k, leaf.format(*v)) for k, v in values.items()] + [("f", "{}")], "order_id string, operational_data string")
    assert {tuple(r) for r in strict_view_failures(facts).collect()} == {
        ("a", "shipping_priority", "high"), ("b", "shipping_priority", "2.7"), ("b", "is_bulk", "maybe"), ("c", "is_bulk", "")}
    good = facts.where("order_id IN ('d', 'e', 'f')")
    assert flatten_operational_json(good, strict=True).collect() == flatten_operational_json(good).collect()
    with pytest.raises(PySparkException, match="high"):
        flatten_operational_json(facts.where("order_id = 'a'"), strict=True).collect()
    folder = os.path.join(data_dir, "sf0.001")
    tables = [read_table(spark, folder, t) for t in ("order_facts", "client_dim", "product_dim")]
    bad = strict_view_failures(tables[0]).select("order_id").distinct()
    kept = [tables[0].join(bad, "order_id", "left_anti"), *tables[1:]]
    assert sorted(map(str, orders_analytics(*kept, strict=True).collect())) == sorted(map(str, orders_analytics(*kept).collect()))

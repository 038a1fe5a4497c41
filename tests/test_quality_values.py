"""Data-quality reports on rows made up for the test, with the values worked out by hand."""

from orderstar.operators import cleaning, identity
from tests.helpers import as_set, staged_rows


def _row(line, order="ORD-000000000001", client="CLI-0000000001", name="Acme", quantity="1", price="1.00",
         ordered="2024-01-02", delivered=None, status="pending", data=None):
    return ("d/x_20240101.csv", line, order, client, name, "PRD-000001", "Valve", quantity, price, ordered, delivered,
            status, "West", "Rep A", data)


def test_salvage_takes_complete_values_only(spark):
    cut = '{"shipping": {"method": "express", "priority": 2, "instructions": "leave at'
    flags = '{"flags": {"is_bulk": true, "is_international": fal'
    staged = staged_rows(spark, [_row(1, data=cut), _row(2, data=flags), _row(3, data='{"device": {"platform": "web"}}'),
                                 _row(4), _row(5, data='{"priority": 2.5, "version" : "1.0", "priority": 7')])
    got = as_set(cleaning.json_salvage(staged).drop("export_file"))
    assert got == {(1, "express", 2, None, None, None, None, None, None),
                   (2, None, None, None, None, None, None, True, None),
                   (5, None, 7, None, None, None, "1.0", None, None)}


def test_name_variants_differ_in_form_only(spark):
    dim = spark.createDataFrame([(1, "CLI-0000000001", "Acme"), (2, "CLI-0000000002", "Borealis")],
                                "client_key long, client_id string, client_name string")
    staged = staged_rows(spark, [_row(1, name="ACME "), _row(2, client="CLI-0000000003", name="Ａcme"),
                                 _row(3, client="CLI-0000000002", name="Borealis"), _row(4, client="CLI-0000000004", name=None)])
    got = [(r.normalized_name, set(r.variants), r.n_ids) for r in identity.client_name_variants(dim, staged).collect()]
    assert got == [("acme", {"Acme", "ACME ", "Ａcme"}, 2)]

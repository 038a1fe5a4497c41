"""Which staged rows break which load rule, on made-up rows with odd values."""

from orderstar.operators.cleaning import null_tokens
from orderstar.operators.constraints import constraint_violations
from tests.helpers import staged_rows


def row(line, order_id="ORD-1", client_id="CLI-1", client_name="Acme", product_id="PRD-1",
        product_name="Valve", quantity="1", unit_price="1.00", status="pending", region="West",
        sales_rep="Rep", file="d/f_20230101.csv"):
    return (file, line, order_id, client_id, client_name, product_id, product_name, quantity, unit_price,
            "2023-01-01", None, status, region, sales_rep, None)


def test_rules(spark):
    long_name = "N" * 256
    rows = [
        row(1),                                              # clean
        row(2, order_id="ORD-2", quantity="1.2.3"),          # bad number
        row(3, order_id="ORD-3", unit_price="."),            # bad price syntax
        row(4, order_id=None),                               # null order id
        row(5, order_id="None", client_id=None),             # null order id but no client: no rule
        row(6, order_id="ORD-6", unit_price="1"),            # kept row of ORD-6 ("1" < "999999999")
        row(7, order_id="ORD-6", unit_price="999999999"),    # overflow, but not the kept row
        row(8, order_id="ORD-8", unit_price="999999999"),    # overflow on the kept row
        row(9, order_id="ORD-9", region="R" * 51),           # too long on the kept row
        row(10, order_id="ORD-10", client_name=long_name),   # long client name on any row with an id
        row(11, order_id="ORD-11", client_id=None, product_name=long_name),  # long product name
        row(12, order_id="ORD-12", quantity="2147483648"),   # quantity overflow is a bad number
    ]
    got = {(r.line_no, r.rule) for r in constraint_violations(null_tokens(staged_rows(spark, rows))).collect()}
    assert got == {(2, "bad_number"), (3, "bad_number"), (4, "null_order_id"), (8, "price_overflow"),
                   (9, "too_long"), (10, "too_long"), (11, "too_long"), (12, "bad_number")}

"""Values returned by the fact upsert, the outlier reports and the store's table creation."""

from decimal import Decimal
from orderstar.operators.approx import approx_top_clients
from orderstar.operators.outliers import price_outliers, quantity_outliers


def _row(line, order, client, quantity, price="5", status="Shipped"):
    return ("d/orders_export_20230105.csv", line, order, client, "n", "PRD-1", "p", quantity, price,
            "2023-01-04", None, status, "West", "rep", "{}")


def test_outliers_lie_strictly_beyond_the_limits(spark):
    prices = ["0.15"] * 5 + ["0.45", "0.46", "0.05", "0.04"]
    view = spark.createDataFrame([(f"O{i}", "P", q, Decimal(p)) for i, (p, q) in
                                  enumerate(zip(prices, [1] * 7 + [10, 11]))],
                                 "order_id string, product_id string, quantity int, unit_price decimal(10,2)")
    assert sorted((str(r.unit_price), r.direction) for r in price_outliers(view).collect()) == [
        ("0.04", "low"), ("0.46", "high")]
    assert [r.quantity for r in quantity_outliers(view).collect()] == [11]


def test_top_clients_read_their_rows_once(spark):
    rows = spark.range(1000).selectExpr("IF(id % 2 = 0, 'big', concat('c', id)) AS client_id")
    top = approx_top_clients(rows)
    assert [tuple(r) for r in top.collect()] == [("big", 500)]
    assert "Range" not in top._jdf.queryExecution().executedPlan().toString()

"""End-to-end loads: a three-day scenario, replay against sequential loads, policies."""
import datetime as dt
import uuid

import pytest
from orderstar.plans.backfill import replay
from orderstar.plans.store import StarStore
from orderstar.schemas import CLIENT_DIM_SCHEMA, FACT_SCHEMA, PRODUCT_DIM_SCHEMA
from tests.helpers import staged_rows

HEADER = ("order_id;client_id;client_name;product_id;product_name;quantity;unit_price;order_date;"
          "delivery_date;status;region;sales_rep;operational_data")

# Made-up export files for the test: three daily deliveries of one desk.
DAY1 = "\n".join([HEADER,
    'ORD-000001;CLI-0001;Acme;PRD-0001;Valve;10.0;$20.50;2023-07-01;18/07/2023;PENDING;West;Rep A;'
    '"{""shipping"":{""method"":""economy"",""priority"":2,""instructions"":""""},""device"":{""platform"":""api""},""flags"":{""is_bulk"":true}}"',
    'ORD-000002;CLI-0002;None;PRD-0002;Pump;-5;1,000.00;02-Jul-2023;2023-07-20;Shipped;East;Rep B;'
    '"{""shipping"":{""method"":""express"",""priority"":1"',
    "ORD-000003;CLI-0001;Acme;PRD-0002;Pump;2.5;100;2023-07-03 00:00:00;31/02/2023;confirmed;West;Rep A;",
    "ORD-000003;CLI-0001;Acme;PRD-0002;Pump;2.5;100;2023-07-03 00:00:00;31/02/2023;confirmed;West;Rep A;",
    "ORD-000004;;Ghost;PRD-0003;Gauge;1;9.99;2023-07-04;;pending;Central;Rep A;",
    'ORD-000005;CLI-0003;Borealis;PRD-0004;;N/A;5.00;04-07-2023;;pending;South;;'
    '"{""device"":{""platform"":""web""},""flags"":{""is_international"":true}}"',
]) + "\n"
DAY2 = "\n".join([HEADER,
    'ORD-000001;CLI-0003;Borealis;PRD-0002;Pump;12;21.00;2023-08-01;;DELIVERED;East;Rep B;'
    '"{""device"":{""platform"":""web""},""flags"":{""is_international"":false}}"',
    "ORD-000006;CLI-0002;Cobalt;PRD-0001;Valve;4;20.505;05/08/2023;;pending;East;Rep B;None",
]) + "\n"
DAY3 = "\n".join([HEADER,
    "ORD-000007;CLI-0009;Dune;PRD-0001;Valve;1.2.3;1.00;2023-08-06;;pending;East;Rep B;",
    ";CLI-0001;Acme;PRD-0001;Valve;1;1.00;2023-08-06;;pending;East;Rep B;",
]) + "\n"
FILES = {"desk/orders_export_20230701.csv": DAY1, "desk/orders_export_20230702.csv": DAY2,
         "desk/orders_export_20230703.csv": DAY3}


def empty_store(spark, tmp_path):
    store = StarStore(spark, str(tmp_path / f"store-{uuid.uuid4().hex[:6]}"))
    store.seed(spark.createDataFrame([], CLIENT_DIM_SCHEMA), spark.createDataFrame([], PRODUCT_DIM_SCHEMA),
               spark.createDataFrame([], FACT_SCHEMA))
    return store


def test_rejected_rows_are_counted_as_delivered(spark):
    from orderstar.sources.tables import facts_as_text
    # the same made-up line delivered twice, with a price that has two points
    row = ("west/orders_export_20240101.csv", 1, "ORD-1", "CLI-1", "Alpha", "PRD-1", "Pump", "1", "1.2.3") + (None,) * 6
    empty = [spark.createDataFrame([], s) for s in (CLIENT_DIM_SCHEMA, PRODUCT_DIM_SCHEMA)]
    result = replay(staged_rows(spark, [row, row]), *empty, facts_as_text(spark.createDataFrame([], FACT_SCHEMA)), policy="quarantine")
    assert [r["rows_rejected"] for r in result.file_log.collect()] == [2]

"""The order feed and the orders it leaves out."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

import pytest
from conftest import assert_same
from pyspark.sql import functions as F

from prepflow.operators.relational import hot_keys, skew_split_join
from prepflow.plans import orders
from prepflow.sources.sinks import publish_new, read_topic


def test_feed_matches_duckdb_sql(spark, sf001):
    assert_same(orders.customer_orders_feed(spark, sf001), sf001, orders.CUSTOMER_ORDERS_FEED_SQL, json_cols=(0,))


def test_unmatched_matches_duckdb_sql(spark, sf001):
    assert_same(orders.customer_orders_unmatched(spark, sf001), sf001, orders.CUSTOMER_ORDERS_UNMATCHED_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_retention_matches_duckdb_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(orders.customer_cohort_retention(spark, folder), folder, orders.CUSTOMER_COHORT_RETENTION_SQL)


def test_feed_and_unmatched_cover_orders(spark, odd):
    """Every order is either matched (once per matching customer row) or listed as unmatched."""
    orders.register_catalog_tables(spark, odd, ["customers", "sales_orders"])
    matched = orders.customer_orders(spark.table("customers"), spark.table("sales_orders"))
    matched_ids = {r[0] for r in matched.select("SalesOrderID").distinct().collect()}
    unmatched = orders.customer_orders_unmatched(spark, odd)
    unmatched_ids = {r[0] for r in unmatched.select("SalesOrderID").distinct().collect()}
    all_ids = {r[0] for r in spark.table("sales_orders").select("SalesOrderID").distinct().collect()}
    assert matched_ids | unmatched_ids == all_ids
    assert not matched_ids & unmatched_ids


def test_hand_made_cases(spark):
    # Made-up customers and orders for the test.
    customers = spark.createDataFrame(
        [(1, "Ann"), (2, None), (3, 'Zoë "Q" Ñ'), (3, "Zoe Again"), (None, "Nobody"), (4, "No Orders")],
        "CustomerID bigint, Fullname string",
    )
    order_rows = spark.createDataFrame(
        [
            (10, 1, datetime.date(2024, 1, 2), Decimal("10.50")),
            (11, 2, None, Decimal("-3.00")),
            (12, 3, datetime.date(2023, 5, 6), None),
            (13, 99, datetime.date(2022, 1, 1), Decimal("1.00")),
            (14, None, datetime.date(2022, 1, 1), Decimal("1.00")),
        ],
        "SalesOrderID bigint, CustomerID bigint, OrderDate date, TotalDue decimal(18,2)",
    )
    values = [json.loads(r.value) for r in orders.customer_order_messages(customers, order_rows).collect()]
    by_order = {}
    for v in values:
        by_order.setdefault(v["SalesOrderID"], []).append(v)
    assert set(by_order) == {10, 11, 12}
    assert by_order[10] == [{"CustomerID": 1, "Fullname": "Ann", "SalesOrderID": 10, "OrderDate": "2024-01-02", "TotalDue": 10.5}]
    assert list(by_order[11][0]) == ["CustomerID", "SalesOrderID", "TotalDue"]
    assert sorted(v["Fullname"] for v in by_order[12]) == ["Zoe Again", 'Zoë "Q" Ñ']
    missing = {r.SalesOrderID: r.reason for r in orders.unmatched_orders(customers, order_rows).collect()}
    assert missing == {13: "unknown_customer", 14: "null_customer"}


def test_publish_to_file_topic(spark, sf0001, tmp_path):
    orders.register_catalog_tables(spark, sf0001, ["customers", "sales_orders"])
    out = str(tmp_path / "topic")
    sent = orders.run_customer_orders_feed(spark, sink_format="parquet", path=out)
    written = spark.read.parquet(out)
    assert {r.topic for r in written.select("topic").distinct().collect()} == {"customer_orders"}
    assert sorted(r.value for r in written.collect()) == sorted(r.value for r in sent.collect())


def test_skew_split_join_equals_plain_join(spark):
    # Made-up orders where one customer owns a third of the rows, plus NULL and unknown keys.
    rows = [(i, 7 if i % 3 == 0 else (None if i % 17 == 0 else i % 500)) for i in range(3000)]
    big = spark.createDataFrame(rows, "SalesOrderID bigint, CustomerID bigint")
    dim = spark.createDataFrame([(7, "hot"), (7, "hot again")] + [(k, f"c{k}") for k in range(1, 400)], "CustomerID bigint, Fullname string")
    assert hot_keys(big, "CustomerID") == [7]
    for how in ("inner", "left_anti"):
        split = skew_split_join(big, dim, "CustomerID", how)
        plain = big.join(dim, "CustomerID", how)
        assert split.count() == plain.count()
        assert split.exceptAll(plain.select(*split.columns)).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_incremental_feed_matches_duckdb_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(orders.customer_orders_incremental_feed(spark, folder), folder, orders.CUSTOMER_ORDERS_INCREMENTAL_FEED_SQL, json_cols=(1,))


def test_failed_run_publishes_nothing(spark, tmp_path):
    messages = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "value string")
    broken = messages.withColumn("value", F.when(F.col("value") == "b", F.raise_error(F.lit("lost"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="lost"):
        publish_new(broken, "t", f"{tmp_path}/topic", 1)
    assert read_topic(spark, f"{tmp_path}/topic").count() == 0
    for run in (1, 1, 2):
        publish_new(messages, "t", f"{tmp_path}/topic", run)
    publish_new(messages.limit(1), "other", f"{tmp_path}/topic", 3)
    assert sorted(map(tuple, read_topic(spark, f"{tmp_path}/topic").collect())) == [("other", "a", 3), ("t", "a", 1), ("t", "b", 1)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_catalog_tables_match_duckdb_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(orders.customer_orders_catalog_tables(spark, folder), folder, orders.CUSTOMER_ORDERS_CATALOG_TABLES_SQL)


def test_bucketed_tables_join_without_an_exchange(spark, tmp_path):
    customers = spark.range(500).selectExpr("id AS CustomerID", "string(id) AS Fullname")
    placed = spark.range(2000).selectExpr("id AS SalesOrderID", "id % 500 AS CustomerID", "DATE '2024-01-01' AS OrderDate", "1.5BD AS TotalDue")
    names = orders.save_order_tables(customers, placed, str(tmp_path), "plan_test_", buckets=4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        pairs = orders.customer_orders_in_place(*(spark.table(n) for n in names))
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert pairs.count() == 2000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for name in names:
            spark.sql(f"DROP TABLE {name}")

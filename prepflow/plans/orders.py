"""Order feed: join catalog customers to their orders and publish one JSON message per order.

The join is an inner equi-join on ``CustomerID``.  Customer keys that own a large share
of the orders (the shared guest account, heavy buyers) are found from a sample of the
order keys and joined against a broadcast of their few customer rows; all other orders
are joined by shuffle, where Catalyst picks the strategy from the table sizes and adaptive
execution can still split a skewed partition.  No single key lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepflow.operators.relational import hot_keys, rows_to_json, skew_split_join
from prepflow.sources.readers import read_catalog_table, read_table, register_catalog_tables
from prepflow.sources.sinks import publish_new, publish_to_topic, read_topic, save_bucketed_table
from prepflow.workspace import fresh_dir

FEED_COLUMNS = ["CustomerID", "Fullname", "SalesOrderID", "OrderDate", "TotalDue"]
FEED_TOPIC = "customer_orders"


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Matched (customer, order) pairs with the feed's five columns.

    NULL keys never match; a repeated customer or order row yields one row per combination.
    """
    c = customers.select("CustomerID", "Fullname").where(F.col("CustomerID").isNotNull())
    o = orders.select("SalesOrderID", "CustomerID", "OrderDate", "TotalDue").where(
        F.col("CustomerID").isNotNull()
    )
    return skew_split_join(o, c, "CustomerID", "inner").select(*FEED_COLUMNS)


def customer_orders_in_place(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The same pairs from tables that are bucketed by customer, joined bucket by bucket.

    Only the orders of customers that hold 1% of them or more are moved, to spread them over
    many tasks.
    """
    hot = hot_keys(orders, "CustomerID")
    rest = ~F.col("CustomerID").isin(hot) if hot else F.col("CustomerID").isNotNull()
    pairs = orders.where(rest).join(customers.where(rest), "CustomerID").select(*FEED_COLUMNS)
    if not hot:
        return pairs
    return pairs.union(customer_orders(*(t.where(F.col("CustomerID").isin(hot)) for t in (customers, orders))))


def customer_order_messages(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The feed: one JSON ``value`` per matched order, keys in feed order, NULL fields omitted."""
    return rows_to_json(customer_orders(customers, orders), FEED_COLUMNS)


def unmatched_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders the feed leaves out, with the reason: ``null_customer`` or ``unknown_customer``.

    A left anti join against the distinct customer keys keeps every order whose key is
    NULL or unknown; repeated order rows are all kept.
    """
    keys = customers.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct()
    missing = skew_split_join(orders, keys, "CustomerID", "left_anti")
    reason = F.when(F.col("CustomerID").isNull(), F.lit("null_customer")).otherwise(
        F.lit("unknown_customer")
    )
    return missing.select(
        "SalesOrderID", "CustomerID", "OrderDate", "TotalDue", reason.alias("reason")
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue per month of first order and month since then.

    Orders without a date or a known customer are left out, and copies of an order count once.
    Orders are summed per customer and month before anything is joined, so a customer with many
    orders is a few rows from there on.
    """
    dated = orders.where("OrderDate IS NOT NULL AND CustomerID IS NOT NULL").dropDuplicates(["SalesOrderID"])
    monthly = dated.groupBy("CustomerID", F.trunc("OrderDate", "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum(F.coalesce("TotalDue", F.lit(0))).alias("total_due")
    )
    known = monthly.join(customers.select("CustomerID").distinct(), "CustomerID", "left_semi")
    first = F.min("month").over(Window.partitionBy("CustomerID"))
    placed = known.withColumn("cohort_month", first)
    later = lambda part: part("month") - part("cohort_month")
    cells = placed.groupBy("cohort_month", (12 * later(F.year) + later(F.month)).alias("months_later")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"),
        F.sum("total_due").cast("decimal(28,2)").alias("total_due"),
    )
    started = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("retention", F.col("customers") / started)


def save_order_tables(customers: DataFrame, orders: DataFrame, path: str, prefix: str = "", buckets: int = 64) -> tuple[str, str]:
    """Keep both tables in the catalog, laid out by customer, with their files under ``path``.

    ``prefix`` comes before the table names and may name a database (``sales.``).  Choose
    ``buckets`` so that one holds about as much as a task should read.
    """
    names = f"{prefix}customers_by_id", f"{prefix}orders_by_customer"
    for name, table in zip(names, (customers, orders)):
        save_bucketed_table(table, name, "CustomerID", buckets, f"{path}/{name}")
    return names


def run_customer_orders_feed(
    spark: SparkSession,
    sink_format: str = "kafka",
    servers: str | None = None,
    path: str | None = None,
    topic: str = FEED_TOPIC,
    database: str | None = None,
) -> DataFrame:
    """Read ``customers`` and ``sales_orders`` from the catalog, build the feed, publish it.

    Returns the published messages.  ``sink_format`` and ``servers`` choose the broker;
    a file format writes ``(topic, value)`` rows to ``path``.
    """
    customers = read_catalog_table(spark, "customers", database)
    orders = read_catalog_table(spark, "sales_orders", database)
    messages = customer_order_messages(customers, orders)
    publish_to_topic(messages, topic, servers=servers, sink_format=sink_format, path=path)
    return messages


# ---------------------------------------------------------------------------------------
# Named queries over a folder of Parquet tables.
# ---------------------------------------------------------------------------------------

def customer_orders_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the feed from the catalog tables to a file-backed topic and return what was written."""
    register_catalog_tables(spark, folder, ["customers", "sales_orders"])
    out = fresh_dir(spark, "customer_orders_feed")
    run_customer_orders_feed(spark, sink_format="parquet", path=out)
    return spark.read.parquet(out).where(F.col("topic") == FEED_TOPIC).select("value")


def customer_orders_catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Save customers and orders as bucketed catalog tables and return their matched pairs, joined in place."""
    tables = [read_table(spark, folder, name) for name in ("customers", "sales_orders")]
    names = save_order_tables(*tables, fresh_dir(spark, "customer_orders_catalog_tables"))
    return customer_orders_in_place(*(spark.table(name) for name in names))


def customer_orders_incremental_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feed three times into one topic: over the orders before 2024, then twice over all.

    Each message appears once, with the run that published it; the last run finds nothing new.
    """
    customers, orders = (read_table(spark, folder, name) for name in ("customers", "sales_orders"))
    topic = fresh_dir(spark, "customer_orders_incremental_feed")
    for run, part in enumerate((orders.where("OrderDate < DATE '2024-01-01'"), orders, orders), 1):
        publish_new(customer_order_messages(customers, part), FEED_TOPIC, topic, run)
    return read_topic(spark, topic).select("run", "value")


def customer_orders_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with no matching customer, with the reason."""
    register_catalog_tables(spark, folder, ["customers", "sales_orders"])
    return unmatched_orders(spark.table("customers"), spark.table("sales_orders"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each starting month order again in later months, and for how much."""
    return cohort_retention(read_table(spark, folder, "customers"), read_table(spark, folder, "sales_orders"))


# ---------------------------------------------------------------------------------------
# DuckDB SQL (over the input tables as views) stating what the queries return, for the tests.
# ---------------------------------------------------------------------------------------

# The feed: one JSON object per matched (customer, order) pair, NULL fields left out.
CUSTOMER_ORDERS_FEED_SQL = """
SELECT '{' || concat_ws(',',
         '"CustomerID":' || CAST(c.CustomerID AS VARCHAR),
         CASE WHEN c.Fullname IS NOT NULL THEN '"Fullname":' || CAST(to_json(c.Fullname) AS VARCHAR) END,
         '"SalesOrderID":' || CAST(o.SalesOrderID AS VARCHAR),
         CASE WHEN o.OrderDate IS NOT NULL THEN '"OrderDate":"' || strftime(o.OrderDate, '%Y-%m-%d') || '"' END,
         CASE WHEN o.TotalDue IS NOT NULL THEN '"TotalDue":' || CAST(o.TotalDue AS VARCHAR) END
       ) || '}' AS value
FROM customers c
JOIN sales_orders o ON c.CustomerID = o.CustomerID
"""

# The matched pairs behind the feed.
CUSTOMER_ORDERS_CATALOG_TABLES_SQL = """
SELECT CustomerID, Fullname, SalesOrderID, OrderDate, TotalDue FROM customers JOIN sales_orders USING (CustomerID)
"""

# Each different message once, with the run that first saw an order behind it.
CUSTOMER_ORDERS_INCREMENTAL_FEED_SQL = f"""
SELECT DISTINCT CASE WHEN json_extract_string(value, '$.OrderDate') < '2024' THEN 1 ELSE 2 END AS run, value
FROM ({CUSTOMER_ORDERS_FEED_SQL})
"""

# Orders with a NULL or unknown customer key, with the reason.
CUSTOMER_ORDERS_UNMATCHED_SQL = """
SELECT o.SalesOrderID, o.CustomerID, o.OrderDate, o.TotalDue,
       CASE WHEN o.CustomerID IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM sales_orders o
WHERE o.CustomerID IS NULL
   OR o.CustomerID NOT IN (SELECT CustomerID FROM customers WHERE CustomerID IS NOT NULL)
"""

# Customers, orders and revenue per starting month and month since then.
CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (
  SELECT DISTINCT ON (SalesOrderID) * FROM sales_orders
  WHERE OrderDate IS NOT NULL AND CustomerID IN (SELECT CustomerID FROM customers WHERE CustomerID IS NOT NULL)),
c AS (SELECT CustomerID, date_trunc('month', min(OrderDate)) AS cohort_month FROM o GROUP BY ALL),
p AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, o.OrderDate) AS INTEGER) AS months_later, o.*
      FROM o JOIN c USING (CustomerID)),
n AS (SELECT cohort_month, count(*) AS n FROM c GROUP BY ALL)
SELECT CAST(p.cohort_month AS DATE) AS cohort_month, months_later, count(DISTINCT CustomerID) AS customers,
       count(*) AS orders, CAST(sum(coalesce(TotalDue, 0)) AS DECIMAL(28,2)) AS total_due,
       count(DISTINCT CustomerID) / any_value(n.n) AS retention
FROM p JOIN n USING (cohort_month) GROUP BY p.cohort_month, months_later
"""

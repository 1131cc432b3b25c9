"""One activity feed from two event types: account transactions and shop orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.plans.shop import SHOP_ROWS_CTE, orders
from eventlens.plans.transactions import TXN_ROWS_CTE


def union_mapped(txns: DataFrame, events: DataFrame) -> DataFrame:
    """Transactions and shop orders mapped to one shape and stacked, nothing removed."""
    t = txns.select(F.lit("txn").alias("source"), F.col("ingest_id").alias("source_id"),
                    F.col("user_id").cast("string").alias("user_key"),
                    F.col("occurred_time").alias("event_time"), F.col("amount").cast("double").alias("amount"))
    o = orders(events).select(F.lit("order").alias("source"), F.col("seq").alias("source_id"),
                              F.col("user_id").alias("user_key"), "event_time", "amount")
    return t.unionByName(o)


# Reference SQL (DuckDB) for tests.
UNION_MAPPED_SQL = "WITH " + TXN_ROWS_CTE + ", " + SHOP_ROWS_CTE + """
SELECT 'txn' AS source, ingest_id AS source_id, CAST(user_id AS VARCHAR) AS user_key, occurred_time AS event_time,
       CAST(amount AS DOUBLE) AS amount
FROM txn_rows
UNION ALL
SELECT 'order', seq, user_id, event_time, amount FROM shop_orders
"""

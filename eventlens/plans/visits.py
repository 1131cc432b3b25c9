"""Visits and attribution: browse and order events of a user put together, late events aside.

An event is late by the rule of :func:`eventlens.plans.joins.classify_join_lateness`. The
streaming forms are in :mod:`eventlens.streaming.event_time`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.intervals import band_join, interval_sessions
from eventlens.operators.running import DEFAULT_CHUNK_SECONDS
from eventlens.plans.joins import classify_join_lateness
from eventlens.plans.shop import SHOP_ROWS_SQL


def visit_report(events: DataFrame, gap_seconds: int = 5, delay_ms: int = 3000,
                 chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """One row per visit: its bounds, browses, orders, amount ordered, and products browsed but not ordered.

    A visit holds a user's events that each follow the one before by at most ``gap_seconds``. A user's products are
    aggregated per visit, and visits are found chunk by chunk, so a busy user is spread over many tasks.
    """
    kept = classify_join_lateness(events, delay_ms).filter(~F.col("late")).select(
        "user_id", "seq", "stream", "product_name", "amount", F.col("event_ms").alias("_s"),
        (F.col("event_ms") + gap_seconds * 1000).alias("_e"))
    tagged = interval_sessions(kept, ["user_id"], "_s", "_e", "seq", F.floor(F.col("_s") / (chunk_seconds * 1000)).cast("bigint"))
    is_order = F.col("stream") == "order"
    products = tagged.groupBy("user_id", "session_id", "product_name").agg(
        F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.count(F.when(~is_order, 1)).alias("_browses"),
        F.count(F.when(is_order, 1)).alias("_orders"), F.sum(F.when(is_order, F.col("amount"))).alias("_amount"))
    left = F.when((F.col("_browses") > 0) & (F.col("_orders") == 0), F.col("product_name"))
    return products.groupBy("user_id", "session_id").agg(
        F.timestamp_millis(F.min("_s")).alias("visit_start"),
        F.timestamp_millis(F.max("_e") - gap_seconds * 1000).alias("visit_end"), F.sum("_browses").alias("browse_count"),
        F.sum("_orders").alias("order_count"), F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("total_amount"),
        F.sort_array(F.collect_list(left)).alias("abandoned_products")).drop("session_id")


def order_attribution(events: DataFrame, within_ms: int = 2000, delay_ms: int = 3000) -> DataFrame:
    """Each order with the latest browse of the same user and product up to ``within_ms`` before it, or none."""
    kept = classify_join_lateness(events, delay_ms).filter(~F.col("late"))
    keys = ["user_id", "product_name"]
    orders = kept.filter("stream = 'order'").select(*keys, F.col("seq").alias("order_seq"), F.col("event_ms").alias("order_ms"),
                                                    F.col("amount").alias("order_amount"))
    browses = kept.filter("stream = 'browse'").select(*keys, F.col("seq").alias("browse_seq"), F.col("event_ms").alias("browse_ms"))
    latest = band_join(browses, orders.select(*keys, "order_seq", "order_ms"), keys, "browse_ms", "order_ms", 0, within_ms).groupBy(
        "order_seq").agg(F.max(F.struct("browse_ms", "browse_seq")).alias("_b"))
    return orders.join(latest, "order_seq", "left").select(
        "order_seq", *keys, "order_amount", F.col("_b.browse_seq").alias("browse_seq"),
        (F.col("order_ms") - F.col("_b.browse_ms")).alias("gap_ms"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

KEPT_EVENTS_SQL = SHOP_ROWS_SQL + """
, stamped AS (
  SELECT *, max(CASE WHEN stream = 'browse' THEN event_ms END) OVER w - 3000 AS wm_b,
         max(CASE WHEN stream = 'order' THEN event_ms END) OVER w - 3000 AS wm_o
  FROM shop_rows WHERE stream IN ('browse', 'order')
  WINDOW w AS (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), kept AS (
  SELECT * FROM stamped WHERE wm_b IS NULL OR wm_o IS NULL OR event_ms >= least(wm_b, wm_o)
)
"""

VISIT_REPORT_SQL = KEPT_EVENTS_SQL + """
, opened AS (
  SELECT *, CASE WHEN event_ms - lag(event_ms) OVER u <= 5000 THEN 0 ELSE 1 END AS opens
  FROM kept WINDOW u AS (PARTITION BY user_id ORDER BY event_ms, seq)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_ms, seq ROWS UNBOUNDED PRECEDING) AS visit FROM opened
)
SELECT user_id, make_timestamp(min(event_ms) * 1000) AS visit_start, make_timestamp(max(event_ms) * 1000) AS visit_end,
       count(*) FILTER (stream = 'browse') AS browse_count, count(*) FILTER (stream = 'order') AS order_count,
       coalesce(sum(amount) FILTER (stream = 'order'), 0.0) AS total_amount,
       list_sort(list_filter(list_distinct(coalesce(list(product_name) FILTER (stream = 'browse'), [])),
                             lambda p: NOT list_contains(coalesce(list(product_name) FILTER (stream = 'order'), []), p)))
         AS abandoned_products
FROM numbered GROUP BY user_id, visit
"""

ORDER_ATTRIBUTION_SQL = KEPT_EVENTS_SQL + """
SELECT o.seq AS order_seq, o.user_id, o.product_name, o.amount AS order_amount, b.seq AS browse_seq,
       o.event_ms - b.event_ms AS gap_ms
FROM (SELECT * FROM kept WHERE stream = 'order') o LEFT JOIN (SELECT * FROM kept WHERE stream = 'browse') b
  ON b.user_id = o.user_id AND b.product_name = o.product_name AND o.event_ms - b.event_ms BETWEEN 0 AND 2000
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY b.event_ms DESC NULLS LAST, b.seq DESC) = 1
"""

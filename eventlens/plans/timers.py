"""Per-user timers over order events: inactivity deadlines and windows flushed on a timer.

Batch forms give the result a timer-driven stream produces once all input
has arrived; the streaming forms are in :mod:`eventlens.streaming.timers`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.running import latest_before, prefix_aggregate
from eventlens.plans.shop import SHOP_ROWS_SQL, orders


def keyed_deadline(events: DataFrame, timeout_ms: int = 10_000, chunk_seconds: int = 60) -> DataFrame:
    """Deadlines that fire: each order registers a timer at its event time + ``timeout_ms`` and cancels
    the user's previous timer; a timer fires unless the user's next order (in event time) comes at or
    before it. One row per fired timer: user, deadline and the order that registered it.

    The next order is found with a running scan in reverse event-time order,
    chunked like every per-user scan, so a hot user is not held in one task.
    """
    o = orders(events).select("seq", "user_id", "event_ms")
    order = [F.col("event_ms").desc(), F.col("seq").desc()]
    chunk = (-F.floor(F.col("event_ms") / (chunk_seconds * 1000))).cast("bigint")
    nxt = latest_before("_next", F.struct((-F.col("event_ms")).alias("t"), (-F.col("seq")).alias("s")),
                        F.col("event_ms"))
    scanned = prefix_aggregate(o, ["user_id"], order, [nxt], chunk, include_current=False)
    deadline = F.col("event_ms") + timeout_ms
    fires = F.col("_next").isNull() | (F.col("_next.v") > deadline)
    return scanned.filter(fires).select("user_id", F.timestamp_millis(deadline).alias("fired_at"),
                                        F.col("seq").alias("registered_by"))


def window_idle_flush(events: DataFrame, size_seconds: int = 10, timeout_seconds: int = 10) -> DataFrame:
    """Per user and event-time window, the result a timer emits ``timeout_seconds`` after the window ends.

    The clock is arrival time: orders of the window that arrived by the
    firing time are counted, later ones are reported as ``late_orders`` and
    not included. Windows fire whether or not more input arrives.
    """
    size_ms = size_seconds * 1000
    start = F.floor(F.col("event_ms") / size_ms).cast("bigint") * size_ms
    o = orders(events).withColumn("_start", start)
    fire_ms = F.col("_start") + size_ms + timeout_seconds * 1000
    on_time = F.unix_millis("received_at") <= fire_ms
    return o.groupBy("user_id", "_start").agg(
        F.count(F.when(on_time, F.lit(1))).alias("order_count"),
        F.sum(F.when(on_time, F.col("amount"))).alias("total_amount"),
        F.count(F.when(~on_time, F.lit(1))).alias("late_orders")).select(
        "user_id", F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"),
        F.timestamp_millis(F.col("_start") + size_ms + timeout_seconds * 1000).alias("fired_at"),
        "order_count", "total_amount", "late_orders").filter(F.col("order_count") > 0)


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

KEYED_DEADLINE_SQL = SHOP_ROWS_SQL + """
SELECT user_id, make_timestamp((event_ms + 10000) * 1000) AS fired_at, seq AS registered_by FROM (
  SELECT *, lead(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, seq) AS next_ms FROM shop_orders)
WHERE next_ms IS NULL OR next_ms > event_ms + 10000
"""

WINDOW_IDLE_FLUSH_SQL = SHOP_ROWS_SQL + """
, w AS (
  SELECT *, CAST(floor(event_ms / 10000.0) AS BIGINT) * 10000 AS s FROM shop_orders
)
SELECT user_id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       make_timestamp((s + 20000) * 1000) AS fired_at,
       count(*) FILTER (WHERE epoch_ms(received_at) <= s + 20000) AS order_count,
       sum(amount) FILTER (WHERE epoch_ms(received_at) <= s + 20000) AS total_amount,
       count(*) FILTER (WHERE epoch_ms(received_at) > s + 20000) AS late_orders
FROM w GROUP BY user_id, s
HAVING count(*) FILTER (WHERE epoch_ms(received_at) <= s + 20000) > 0
"""

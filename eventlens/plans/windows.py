"""Windowed analytics over shop orders: event-time, sliding, session and late-data windows.

Orders are shop events with stream 'order'. Event-time windows are
epoch-aligned ``[start, start + size)``. The late-data jobs compute the
watermark each order saw on arrival (see :mod:`eventlens.operators.lateness`),
so a window's fate does not depend on how input was cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.intervals import interval_sessions
from eventlens.operators.lateness import lateness_status, with_watermark
from eventlens.operators.running import DEFAULT_CHUNK_SECONDS
from eventlens.plans.shop import ARRIVAL, SHOP_ROWS_SQL, orders


def _window_start_ms(ms: Column, size_ms: int) -> Column:
    return F.floor(ms / size_ms).cast("bigint") * size_ms


def _with_window(df: DataFrame, size_seconds: int) -> DataFrame:
    size_ms = size_seconds * 1000
    start = _window_start_ms(F.col("event_ms"), size_ms)
    return df.withColumn("window_start", F.timestamp_millis(start)).withColumn(
        "window_end", F.timestamp_millis(start + size_ms))


def classify_lateness(events: DataFrame, size_seconds: int = 10, delay_ms: int = 3000, grace_ms: int = 2000,
                      chunk_seconds: int | None = None) -> DataFrame:
    """Every order with its window, the watermark it met on arrival and its status."""
    o = _with_window(orders(events), size_seconds)
    o = with_watermark(o, "event_time", ARRIVAL, "received_at", delay_ms, chunk_seconds=chunk_seconds)
    return o.withColumn("status", lateness_status(F.col("window_end"), F.col("watermark"), grace_ms))


def window_late_rows(events: DataFrame, size_seconds: int = 10, delay_ms: int = 3000,
                     grace_ms: int = 2000) -> DataFrame:
    """One row per order: on time, late (within grace) or dropped, with the watermark used."""
    return classify_lateness(events, size_seconds, delay_ms, grace_ms).select(
        "seq", "user_id", "event_time", "window_start", "watermark", "status")


def write_late_rows(events: DataFrame, status_path: str, dropped_path: str) -> None:
    """Write every order's status, and the dropped orders unchanged to a side output."""
    from eventlens.sinks.tables import write_routes
    classified = classify_lateness(events).withColumn(
        "_route", F.when(F.col("status") == "dropped", "dropped").otherwise("kept"))
    kept = classified.persist()
    try:
        kept.select("seq", "user_id", "event_time", "window_start", "watermark", "status").write.mode(
            "overwrite").parquet(status_path)
        write_routes(kept, "_route", {"dropped": (dropped_path, ["seq", "received_at", "stream", "user_id",
                                                                  "product_name", "amount", "event_ms",
                                                                  "event_time"])})
    finally:
        kept.unpersist()


def window_allowed_lateness(events: DataFrame, size_seconds: int = 10, delay_ms: int = 3000,
                            grace_ms: int = 2000) -> DataFrame:
    """Final row per (user, window) over on-time and late orders: times, amounts, total, late count."""
    return final_windows(classify_lateness(events, size_seconds, delay_ms, grace_ms).filter(F.col("status") != "dropped"))


def final_windows(kept: DataFrame) -> DataFrame:
    """The last state of every (user, window), from classified orders that are not dropped."""
    grouped = kept.groupBy("user_id", "window_start", "window_end").agg(
        F.sort_array(F.collect_list(F.struct("received_at", "seq", "event_time", "amount"))).alias("_m"),
        F.sum("amount").alias("total_amount"),
        F.count(F.when(F.col("status") == "late", F.lit(1))).alias("late_count"))
    return grouped.select(
        "user_id", "window_start", "window_end",
        F.transform("_m", lambda x: x["event_time"]).alias("event_times"),
        F.transform("_m", lambda x: x["amount"]).alias("amounts"),
        "total_amount", "late_count")


def window_revisions(kept: DataFrame) -> DataFrame:
    """Every row that a (user, window) emits, from classified orders that are not dropped.

    Revision 0 has the orders on time, when the window fires; revision n adds the n-th late order. On-time orders of a
    window arrive before its late ones. A window whose orders are all late begins with revision 1.
    """
    by_window = Window.partitionBy("user_id", "window_start").orderBy(*ARRIVAL)
    so_far = by_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead("status").over(by_window)
    rows = kept.select(
        "user_id", "window_start", "window_end", "status", following.alias("_next"),
        F.count(F.when(F.col("status") == "late", F.lit(1))).over(so_far).alias("revision"),
        F.collect_list("event_time").over(so_far).alias("event_times"),
        F.collect_list("amount").over(so_far).alias("amounts"), F.sum("amount").over(so_far).alias("total_amount"))
    return rows.filter((F.col("status") == "late") | F.col("_next").isNull() | (F.col("_next") == "late")).drop("status", "_next")


def write_allowed_lateness(events: DataFrame, final_path: str, revisions_path: str, size_seconds: int = 10,
                           delay_ms: int = 3000, grace_ms: int = 2000) -> None:
    """Write each window's final row, and every row that it emitted on the way there."""
    kept = classify_lateness(events, size_seconds, delay_ms, grace_ms).filter(F.col("status") != "dropped").persist()
    try:
        final_windows(kept).write.mode("overwrite").parquet(final_path)
        window_revisions(kept).write.mode("overwrite").parquet(revisions_path)
    finally:
        kept.unpersist()


def count_per_window(events: DataFrame, size_seconds: int = 10, delay_ms: int = 0) -> DataFrame:
    """Orders per (window, user, product), leaving out orders whose window had closed on arrival."""
    classified = classify_lateness(events, size_seconds, delay_ms, grace_ms=0)
    kept = classified.filter(F.col("status") == "on_time")
    return kept.groupBy("window_start", "window_end", "user_id", "product_name").agg(
        F.count(F.lit(1)).alias("order_count"))


def window_event_time(events: DataFrame) -> DataFrame:
    """Ten-second event-time counts assuming ordered input: out-of-order arrivals are dropped."""
    return count_per_window(events, 10, 0)


def window_out_of_order(events: DataFrame, delay_ms: int = 3000) -> DataFrame:
    """Ten-second event-time counts tolerating ``delay_ms`` of disorder."""
    return count_per_window(events, 10, delay_ms)


def window_contents(events: DataFrame, size_seconds: int = 10) -> DataFrame:
    """Every member of each user's window, sorted by seq, with bounds, count and total."""
    o = _with_window(orders(events), size_seconds)
    return o.groupBy("user_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_amount"),
        F.sort_array(F.collect_list(F.struct("seq", "product_name", "amount", "event_time"))).alias("members"))


def window_sliding(events: DataFrame, size_seconds: int = 10, slide_seconds: int = 5) -> DataFrame:
    """Order count and amount per user in sliding windows; each order lands in size/slide windows."""
    o = orders(events)
    w = F.window("event_time", f"{size_seconds} seconds", f"{slide_seconds} seconds")
    return o.groupBy("user_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_amount")).select(
        "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "order_count", "total_amount")


def _sessions(o: DataFrame, gap_ms: Column, chunk_seconds: int) -> DataFrame:
    spans = o.select("user_id", "seq", "amount", F.col("event_ms").alias("_s"), (F.col("event_ms") + gap_ms).alias("_e"))
    chunk = F.floor(F.col("_s") / (chunk_seconds * 1000)).cast("bigint")
    tagged = interval_sessions(spans, ["user_id"], "_s", "_e", "seq", chunk)
    return tagged.groupBy("user_id", "session_id").agg(
        F.min("_s").alias("_start"), F.max("_e").alias("_end"), F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("total_amount")).select(
        "user_id", F.timestamp_millis("_start").alias("session_start"),
        F.timestamp_millis("_end").alias("session_end"), "order_count", "total_amount")


def window_session(events: DataFrame, gap_seconds: int = 5, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Sessions per user: orders at most ``gap_seconds`` apart (in event time) share a session."""
    return _sessions(orders(events), F.lit(gap_seconds * 1000), chunk_seconds)


def window_session_dynamic(events: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Sessions where each order's amount, read as seconds (whole ms), sets its own inactivity gap."""
    o = orders(events).filter(F.col("amount") > 0)
    return _sessions(o, F.floor(F.col("amount") * 1000).cast("bigint"), chunk_seconds)


def window_unkeyed(events: DataFrame, size_seconds: int = 10) -> DataFrame:
    """All orders together per window: count, amount and distinct users."""
    o = _with_window(orders(events), size_seconds)
    return o.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_amount"),
        F.count_distinct("user_id").alias("distinct_users"))


def window_processing_time(events: DataFrame, size_seconds: int = 10) -> DataFrame:
    """Order amount per user in windows of arrival (wall-clock) time rather than event time."""
    o = orders(events)
    start = F.floor(F.unix_micros("received_at") / (size_seconds * 1_000_000)).cast("bigint") * size_seconds
    return o.groupBy("user_id", start.alias("_w")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_amount")).select(
        "user_id", F.timestamp_seconds("_w").alias("window_start"),
        F.timestamp_seconds(F.col("_w") + size_seconds).alias("window_end"), "order_count", "total_amount")


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests



def _classified_sql(delay_ms: int, grace_ms: int, size_ms: int = 10_000) -> str:
    return SHOP_ROWS_SQL + f"""
, windowed AS (
  SELECT *, make_timestamp(CAST(floor(event_ms / {size_ms}.0) AS BIGINT) * {size_ms} * 1000) AS window_start,
         make_timestamp((CAST(floor(event_ms / {size_ms}.0) AS BIGINT) * {size_ms} + {size_ms}) * 1000) AS window_end,
         max(event_time) OVER (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL {delay_ms + 1} MILLISECOND AS watermark
  FROM shop_orders
), classified AS (
  SELECT *, CASE WHEN watermark IS NULL OR watermark < window_end - INTERVAL 1 MILLISECOND THEN 'on_time'
                 WHEN watermark < window_end - INTERVAL 1 MILLISECOND + INTERVAL {grace_ms} MILLISECOND THEN 'late'
                 ELSE 'dropped' END AS status
  FROM windowed
)
"""


WINDOW_LATE_ROWS_SQL = _classified_sql(3000, 2000) + """
SELECT seq, user_id, event_time, window_start, watermark, status FROM classified
"""

WINDOW_ALLOWED_LATENESS_SQL = _classified_sql(3000, 2000) + """
SELECT user_id, window_start, window_end,
       list(event_time ORDER BY received_at, seq) AS event_times,
       list(amount ORDER BY received_at, seq) AS amounts,
       sum(amount) AS total_amount, count(*) FILTER (WHERE status = 'late') AS late_count
FROM classified WHERE status <> 'dropped'
GROUP BY user_id, window_start, window_end
"""


def _count_per_window_sql(delay_ms: int) -> str:
    return _classified_sql(delay_ms, 0) + """
SELECT window_start, window_end, user_id, product_name, count(*) AS order_count
FROM classified WHERE status = 'on_time'
GROUP BY ALL
"""


WINDOW_EVENT_TIME_SQL = _count_per_window_sql(0)
WINDOW_OUT_OF_ORDER_SQL = _count_per_window_sql(3000)

WINDOW_CONTENTS_SQL = SHOP_ROWS_SQL + """
SELECT user_id, make_timestamp(CAST(floor(event_ms / 10000.0) AS BIGINT) * 10000000) AS window_start,
       make_timestamp(CAST(floor(event_ms / 10000.0) AS BIGINT) * 10000000 + 10000000) AS window_end,
       count(*) AS order_count, sum(amount) AS total_amount,
       list(struct_pack(seq := seq, product_name := product_name, amount := amount, event_time := event_time)
            ORDER BY seq) AS members
FROM shop_orders GROUP BY ALL
"""

WINDOW_SLIDING_SQL = SHOP_ROWS_SQL + """
, starts AS (
  SELECT user_id, amount, unnest([CAST(floor(event_ms / 5000.0) AS BIGINT) * 5000,
                                  CAST(floor(event_ms / 5000.0) AS BIGINT) * 5000 - 5000]) AS s
  FROM shop_orders
)
SELECT user_id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       count(*) AS order_count, sum(amount) AS total_amount
FROM starts GROUP BY user_id, s
"""

WINDOW_SESSION_SQL = SHOP_ROWS_SQL + """
, flagged AS (
  SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, seq) <= 5000
                 THEN 0 ELSE 1 END AS opens
  FROM shop_orders
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_ms, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM flagged
)
SELECT user_id, make_timestamp(min(event_ms) * 1000) AS session_start,
       make_timestamp((max(event_ms) + 5000) * 1000) AS session_end, count(*) AS order_count,
       sum(amount) AS total_amount
FROM numbered GROUP BY user_id, session
"""

WINDOW_SESSION_DYNAMIC_SQL = SHOP_ROWS_SQL + """
, spans AS (
  SELECT *, event_ms + CAST(floor(amount * 1000) AS BIGINT) AS end_ms FROM shop_orders WHERE amount > 0
), flagged AS (
  SELECT *, CASE WHEN event_ms <= max(end_ms) OVER (PARTITION BY user_id ORDER BY event_ms, seq
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS opens
  FROM spans
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_ms, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM flagged
)
SELECT user_id, make_timestamp(min(event_ms) * 1000) AS session_start, make_timestamp(max(end_ms) * 1000) AS session_end,
       count(*) AS order_count, sum(amount) AS total_amount
FROM numbered GROUP BY user_id, session
"""

WINDOW_UNKEYED_SQL = SHOP_ROWS_SQL + """
SELECT make_timestamp(CAST(floor(event_ms / 10000.0) AS BIGINT) * 10000000) AS window_start,
       make_timestamp(CAST(floor(event_ms / 10000.0) AS BIGINT) * 10000000 + 10000000) AS window_end,
       count(*) AS order_count, sum(amount) AS total_amount, count(DISTINCT user_id) AS distinct_users
FROM shop_orders GROUP BY ALL
"""

WINDOW_PROCESSING_TIME_SQL = SHOP_ROWS_SQL + """
SELECT user_id, make_timestamp(CAST(floor(epoch_us(received_at) / 10000000.0) AS BIGINT) * 10000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(received_at) / 10000000.0) AS BIGINT) * 10000000 + 10000000) AS window_end,
       count(*) AS order_count, sum(amount) AS total_amount
FROM shop_orders GROUP BY ALL
"""

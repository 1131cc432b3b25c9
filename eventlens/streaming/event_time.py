"""Event-time streams over arrived shop events: windows, interval joins and visits.

State is Spark's own: the watermark closes windows, removes events that can't find a
partner any more and forgets finished visits. Its delay is that of the rule which events
are late, so no event that the rule keeps comes too late for Spark. All functions take
the events of :mod:`eventlens.streaming.arrivals`, as a stream or as a table, and give
the same rows for both; a stream holds back what may still change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _before(time: Column, ms: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) - ms * 1000)


def window_closed(size_seconds: int, delay_ms: int) -> Column:
    """Whether the order's window had closed when it arrived."""
    end = F.window("event_time", f"{size_seconds} seconds")["end"]
    return F.coalesce(end <= _before(F.col("orders_reached"), delay_ms), F.lit(False))


def is_late(delay_ms: int) -> Column:
    """Whether an event lies before what both sides had reached, less the delay, when it arrived."""
    reached = F.least("browses_reached", "orders_reached")
    either_missing = F.col("browses_reached").isNull() | F.col("orders_reached").isNull()
    return ~either_missing & (F.col("event_time") < _before(reached, delay_ms))


def orders_per_window(events: DataFrame, size_seconds: int = 10, delay_ms: int = 0) -> DataFrame:
    """Orders per window, user and product; each window comes out once, after it has closed."""
    kept = events.filter((F.col("stream") == "order") & ~window_closed(size_seconds, delay_ms))
    counts = kept.withWatermark("event_time", f"{delay_ms} milliseconds").groupBy(
        F.window("event_time", f"{size_seconds} seconds").alias("w"), "user_id", "product_name").agg(
        F.count(F.lit(1)).alias("order_count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_id",
                         "product_name", "order_count")


def interval_pairs(events: DataFrame, delay_ms: int = 3000, lower_ms: int = -2000, upper_ms: int = 2000) -> DataFrame:
    """Browses and orders of a user whose times lie within the interval, late events aside.

    Both sides have a watermark, and the join condition bounds their distance, so an event is forgotten once the
    slower side has passed all its possible partners.
    """
    def side(name: str) -> DataFrame:
        rows = events.filter((F.col("stream") == name) & ~is_late(delay_ms)).select(
            F.col("user_id").alias(f"{name}_user"), F.col("seq").alias(f"{name}_seq"),
            F.col("product_name").alias(f"{name}_product"), F.col("event_time").alias(f"{name}_time"),
            F.col("event_ms").alias(f"{name}_ms"), F.col("amount").alias(f"{name}_amount"))
        return rows.withWatermark(f"{name}_time", f"{delay_ms} milliseconds")

    near = (f"browse_user = order_user AND order_time >= browse_time + INTERVAL {lower_ms / 1000} SECONDS "
            f"AND order_time <= browse_time + INTERVAL {upper_ms / 1000} SECONDS")
    return side("browse").join(side("order"), F.expr(near)).select(
        F.col("browse_user").alias("user_id"), "browse_seq", "order_seq", "browse_product", "order_product",
        (F.col("order_ms") - F.col("browse_ms")).alias("gap_ms"), "order_amount")


def late_events(events: DataFrame, stream: str, delay_ms: int = 3000) -> DataFrame:
    """The side output of :func:`interval_pairs` and :func:`visits` for late events of one stream."""
    return events.filter((F.col("stream") == stream) & is_late(delay_ms))


def order_sessions(events: DataFrame, gap_seconds: int = 5, delay_ms: int = 3000) -> DataFrame:
    """Sessions of each user's orders, at most ``gap_seconds`` apart; an order that closes a gap joins two of them.

    An order that arrives after the watermark has passed it is left out, as its session may be out already.
    """
    passed = F.coalesce(F.col("event_time") <= _before(F.col("orders_reached"), delay_ms), F.lit(False))
    kept = events.filter((F.col("stream") == "order") & ~passed)
    return kept.withWatermark("event_time", f"{delay_ms} milliseconds").groupBy(
        "user_id", F.session_window("event_time", f"{gap_seconds} seconds").alias("s")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_amount")).select(
        "user_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "order_count",
        "total_amount")


def visits(events: DataFrame, gap_seconds: int = 5, delay_ms: int = 3000) -> DataFrame:
    """What a user looked at, bought and left behind: events of both sides, each at most ``gap_seconds`` after the last.

    ``abandoned_products`` were browsed but not ordered in the visit. Late events belong to no visit.
    """
    # The watermark of both sides together is the slower one's; a millisecond more keeps a visit open
    # for an event that lies exactly on it.
    sides = [events.filter((F.col("stream") == name) & ~is_late(delay_ms)).withWatermark(
        "event_time", f"{delay_ms + 1} milliseconds") for name in ("browse", "order")]
    is_order = F.col("stream") == "order"
    return sides[0].unionByName(sides[1]).groupBy(
        "user_id", F.session_window("event_time", f"{gap_seconds} seconds").alias("s")).agg(
        F.max("event_time").alias("visit_end"), F.count(F.when(~is_order, 1)).alias("browse_count"),
        F.count(F.when(is_order, 1)).alias("order_count"),
        F.coalesce(F.sum(F.when(is_order, F.col("amount"))), F.lit(0.0)).alias("total_amount"),
        F.collect_set(F.when(~is_order, F.col("product_name"))).alias("_browsed"),
        F.collect_set(F.when(is_order, F.col("product_name"))).alias("_ordered")).select(
        "user_id", F.col("s.start").alias("visit_start"), "visit_end", "browse_count", "order_count", "total_amount",
        F.sort_array(F.array_except("_browsed", "_ordered")).alias("abandoned_products"))


def attributed_orders(events: DataFrame, within_ms: int = 2000, delay_ms: int = 3000) -> DataFrame:
    """Each order with the latest browse of the same user and product up to ``within_ms`` before it, or none.

    An order comes out once no such browse can arrive any more.
    """
    orders = events.filter((F.col("stream") == "order") & ~is_late(delay_ms)).select(
        F.col("seq").alias("order_seq"), "user_id", "product_name", F.col("amount").alias("order_amount"),
        F.col("event_ms").alias("order_ms"), F.col("event_time").alias("order_time")).withWatermark(
        "order_time", f"{delay_ms} milliseconds")
    browses = events.filter((F.col("stream") == "browse") & ~is_late(delay_ms)).select(
        F.col("user_id").alias("_user"), F.col("product_name").alias("_product"), F.col("seq").alias("browse_seq"),
        F.col("event_ms").alias("browse_ms"), F.col("event_time").alias("browse_time")).withWatermark(
        "browse_time", f"{delay_ms} milliseconds")
    led = (f"user_id = _user AND product_name = _product AND browse_time <= order_time "
           f"AND browse_time >= order_time - INTERVAL {within_ms / 1000} SECONDS")
    return orders.join(browses, F.expr(led), "left").groupBy(
        "order_time", "order_seq", "user_id", "product_name", "order_amount", "order_ms").agg(
        F.max(F.when(F.col("browse_seq").isNotNull(), F.struct("browse_ms", "browse_seq"))).alias("_b")).select(
        "order_seq", "user_id", "product_name", "order_amount", F.col("_b.browse_seq").alias("browse_seq"),
        (F.col("order_ms") - F.col("_b.browse_ms")).alias("gap_ms"))

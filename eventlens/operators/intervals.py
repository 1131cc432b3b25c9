"""Interval (band) joins and interval sessions that stay linear for hot keys.

An equi-join on a user alone would compare every pair of a user's rows; a
hot user makes that quadratic in one task. Cutting time into buckets as
wide as the band and joining on (key, bucket) keeps each comparison local:
one side is copied to the few buckets its band covers, the other stays in
its own bucket, so each matching pair is found exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ms: Column, width: int) -> Column:
    return F.floor(ms / width).cast("bigint")


def band_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ms: str, right_ms: str,
              lower_ms: int, upper_ms: int, how: str = "inner") -> DataFrame:
    """Rows pairs with equal ``keys`` and left_ms + lower_ms <= right_ms <= left_ms + upper_ms.

    ``how`` is 'inner' or 'left_semi'. The right side is copied to the
    buckets of its band (at most three), the left side keeps one bucket, so
    a left row matches at most once per right row and semi joins give no
    duplicates. Column names of the two sides must not collide.
    """
    width = max(upper_ms - lower_ms, 1)
    lb = left.withColumn("_lb", _bucket(F.col(left_ms), width))
    # A right row at r matches lefts at l with r - upper <= l <= r - lower.
    rr = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    rr = rr.withColumn("_rb", F.explode(F.sequence(_bucket(F.col(right_ms) - upper_ms, width),
                                                    _bucket(F.col(right_ms) - lower_ms, width))))
    cond = [lb["_lb"] == rr["_rb"]] + [lb[k] == rr[f"_r_{k}"] for k in keys]
    band = (rr[right_ms] >= lb[left_ms] + lower_ms) & (rr[right_ms] <= lb[left_ms] + upper_ms)
    joined = lb.join(rr, [*cond, band], how)
    if how == "left_semi":
        return joined.drop("_lb")
    return joined.drop("_lb", "_rb", *[f"_r_{k}" for k in keys])


def interval_sessions(df: DataFrame, keys: Sequence[str], start: str, end: str, tiebreak: str,
                      chunk: Column) -> DataFrame:
    """Tag each row with the session it belongs to: a run of intervals that overlap or touch.

    In (start, tiebreak) order, a row opens a new session when its start is
    beyond every earlier row's end; the session is named by its opening
    row. Rows are put in order within chunks of a key, so a hot key is not
    pinned to one task. ``chunk`` must not decrease with ``start``.

    A table with a row per chunk carries on what later chunks need: how far
    the intervals reach, and the last session opened. Of the rows that open
    one as far as their own chunk tells, only the latest has to be looked
    at: an earlier chunk that reaches its start reaches those before it too.
    """
    part = [*keys, "_chunk"]
    in_chunk = Window.partitionBy(*part).orderBy(start, tiebreak)
    earlier_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)

    def beyond(begin: Column, reach: Column) -> Column:
        return reach.isNull() | (begin > reach)

    rows = df.withColumn("_chunk", chunk).withColumn(
        "_reach", F.max(end).over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)))
    opener = F.when(beyond(F.col(start), F.col("_reach")), F.struct(start, tiebreak))
    rows = rows.withColumn("_opener", F.max(opener).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    opens = F.when(beyond(F.col("_opener")[start], F.col("_before")), F.col("_opener"))
    chunks = rows.groupBy(*part).agg(F.min(start).alias("_begin"), F.max(end).alias("_end"), F.max("_opener").alias("_opener"))
    chunks = chunks.withColumn("_before", F.max("_end").over(earlier_chunks))
    # A chunk that no earlier interval reaches needs nothing from before.
    carried = chunks.select(*part, "_begin", "_before", F.max(opens).over(earlier_chunks).alias("_open")).filter(
        F.col("_begin") <= F.col("_before")).drop("_begin")
    return rows.join(carried, part, "left").select(*df.columns, F.coalesce(opens, F.col("_open")).alias("session_id"))

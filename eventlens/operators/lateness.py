"""Per-row watermarks in arrival order, and the on-time / late / dropped decision.

A stream engine advances its watermark as records arrive: at a record it is
the largest event time seen among earlier arrivals, minus the allowed
delay. Computing that per row in batch makes late-data handling repeatable
and independent of micro-batch boundaries. The running maximum is a global
prefix; :func:`eventlens.operators.running.prefix_aggregate` computes it
per arrival-time chunk plus a prefix over the small chunk table, so no
single task sees all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.running import (DEFAULT_CHUNK_SECONDS, GLOBAL_CHUNK_SECONDS, Prefix, arrival_chunk,
                                         prefix_aggregate)


def with_watermark(df: DataFrame, event_time: str, arrival: Sequence[str], arrival_time: str,
                   delay_ms: int, name: str = "watermark", keys: Sequence[str] = (),
                   chunk_seconds: int | None = None, when: Column | None = None,
                   extra_ms: int = 1) -> DataFrame:
    """Add ``name``: (largest ``event_time`` among earlier arrivals) - ``delay_ms`` - ``extra_ms``.

    NULL for the first arrival. The default ``extra_ms`` of 1 follows the
    stream convention that a watermark trails the largest event time by the
    delay plus one millisecond. ``when`` limits which earlier rows advance
    the watermark (for example one side of a join); ``keys`` gives a
    separate watermark per key.
    """
    if delay_ms < 0:
        raise ValueError("watermark delay must not be negative")
    if chunk_seconds is None:
        chunk_seconds = DEFAULT_CHUNK_SECONDS if keys else GLOBAL_CHUNK_SECONDS
    value = F.col(event_time) if when is None else F.when(when, F.col(event_time))
    out = prefix_aggregate(df, list(keys), list(arrival), [Prefix("_wm_max", "max", value)],
                           arrival_chunk(arrival_time, chunk_seconds), include_current=False)
    shifted = F.timestamp_micros(F.unix_micros("_wm_max") - (delay_ms + extra_ms) * 1000)
    return out.withColumn(name, shifted).drop("_wm_max")


def lateness_status(window_end: Column, watermark: Column, grace_ms: int = 0) -> Column:
    """'on_time' before the window fires, 'late' within the grace period, else 'dropped'.

    A window [start, end) fires when the watermark reaches end - 1 ms and
    closes ``grace_ms`` later.
    """
    fire = F.timestamp_micros(F.unix_micros(window_end) - 1000)
    close = F.timestamp_micros(F.unix_micros(window_end) - 1000 + grace_ms * 1000)
    return (F.when(watermark.isNull() | (watermark < fire), F.lit("on_time"))
            .when(watermark < close, F.lit("late"))
            .otherwise(F.lit("dropped")))

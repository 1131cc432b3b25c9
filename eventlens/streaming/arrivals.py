"""Shop events with the event times that came before them, the common input of the event-time streams.

Whether an event is late depends on the largest event time among earlier arrivals.
Spark's watermark moves only between micro-batches, so on its own it would let more
rows through the longer a batch is. This job parses each line once and notes on every
event how far browses and orders had come when it arrived. What the event-time streams
(:mod:`eventlens.streaming.event_time`) keep is then a plain filter, the same wherever
batches are cut, and Spark's watermark has only to close windows and remove state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.running import GLOBAL_CHUNK_SECONDS, Prefix, arrival_chunk, prefix_aggregate
from eventlens.plans.shop import ARRIVAL, EVENT_COLUMNS, QUARANTINE_COLUMNS, parse_shop_lines
from eventlens.session import use_utc
from eventlens.streaming.batches import batch_path, follow, is_written, start, write_batch

REACHED = {"browses_reached": "browse", "orders_reached": "order"}
EVENT_SCHEMA = ("seq bigint, received_at timestamp, stream string, user_id string, product_name string, amount double, "
                "event_ms bigint, event_time timestamp, browses_reached timestamp, orders_reached timestamp")


def with_reached_times(events: DataFrame, chunk_seconds: int = GLOBAL_CHUNK_SECONDS) -> DataFrame:
    """Browse and order events with the largest event time of each side among earlier arrivals; NULL before any."""
    sides = [Prefix(name, "max", F.when(F.col("stream") == side, F.col("event_time"))) for name, side in REACHED.items()]
    return prefix_aggregate(events.filter(F.col("stream").isin(*REACHED.values())), [], ARRIVAL, sides,
                            arrival_chunk("received_at", chunk_seconds), include_current=False)


def process_arrivals(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Add one micro-batch of raw lines to ``events`` and ``quarantine``.

    ``clock`` holds how far both sides have come. ``events`` is written last: a batch that has them is complete, and is
    not written again when Spark repeats it after a stop, so that readers see every file once.
    """
    spark = use_utc(batch.sparkSession)
    clock, out = os.path.join(output_dir, "clock"), os.path.join(output_dir, "events")
    if is_written(spark, out, batch_id):
        return
    before = spark.read.parquet(batch_path(clock, batch_id - 1)).select(*REACHED).first() if batch_id else (None, None)
    parsed = parse_shop_lines(batch).persist()
    try:
        write_batch(parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS),
                    os.path.join(output_dir, "quarantine"), batch_id)
        events = parsed.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)
        earlier = {name: F.lit(time).cast("timestamp") for name, time in zip(REACHED, before)}
        write_batch(events.agg(*(F.greatest(F.max(F.when(F.col("stream") == side, F.col("event_time"))), earlier[name])
                                 .alias(name) for name, side in REACHED.items())), clock, batch_id)
        write_batch(with_reached_times(events).withColumns({name: F.greatest(name, time) for name, time in earlier.items()})
                    .select(*EVENT_COLUMNS, *REACHED), out, batch_id)
    finally:
        parsed.unpersist()


def start_arrivals(lines: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Start the job over a stream of raw shop lines."""
    return start(lines.writeStream.foreachBatch(lambda batch, batch_id: process_arrivals(batch, batch_id, output_dir)),
                 checkpoint_dir, available_now)


def arrived_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """The events written so far and from now on, as a stream in order of arrival batches."""
    return follow(spark, os.path.join(output_dir, "events"), EVENT_SCHEMA)

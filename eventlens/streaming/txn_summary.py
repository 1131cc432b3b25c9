"""Continuous per-minute transaction summaries with allowed lateness and revisions, in two steps.

:func:`start_messages` parses the messages, quarantines bad ones and routes those whose
minute had closed more than the grace period before they arrived to a late output, by the
largest time stamp among all earlier arrivals.

:func:`start_summaries` keeps the open minutes in Spark's own state. Each batch writes the
minutes it changed, so a late message revises its row; the watermark removes a minute from
the state once its grace period is over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans.transactions import (QUARANTINE_COLUMNS, TXN_COLUMNS, classify_late_messages, event_millis, finish_summary,
                                          minute_of_millis, parse_txn_json, summary_aggregates,
                                          txn_frequent_activity)
from eventlens.session import last_key_wins, use_utc
from eventlens.streaming.batches import batch_path, follow, is_written, read_latest, start, write_batch

MESSAGE_SCHEMA = ("ingest_id bigint, received_at timestamp, id bigint, user_id bigint, amount decimal(18,2), type string, "
                  "balance decimal(18,2), occurred_location string, occurred_time timestamp, occurred_time_stamp bigint, "
                  "event_time timestamp")


def _outputs(output_dir: str) -> dict[str, str]:
    return {name: os.path.join(output_dir, name) for name in ["messages", "late", "quarantine", "clock", "summary", "frequent"]}


def process_txn_batch(batch: DataFrame, batch_id: int, output_dir: str, grace_ms: int = 5000) -> None:
    """Split one micro-batch of raw messages (ingest_id, received_at, payload) into ``messages``, ``late`` and ``quarantine``.

    ``messages`` is written last; a repeated batch that has them is complete. A message whose time stamp no calendar
    has belongs to no minute and is in none of them.
    """
    spark, out = last_key_wins(use_utc(batch.sparkSession)), _outputs(output_dir)
    if is_written(spark, out["messages"], batch_id):
        return
    before = spark.read.parquet(batch_path(out["clock"], batch_id - 1)).first()[0] if batch_id else None
    reached = F.lit(before).cast("bigint")
    parsed = parse_txn_json(batch).persist()
    try:
        write_batch(parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), out["quarantine"], batch_id)
        txns = parsed.filter(F.col("reason").isNull()).select(*TXN_COLUMNS)
        closed = F.coalesce(minute_of_millis(event_millis()) + 60_000 - 1 + grace_ms <= reached, F.lit(False))
        marked = classify_late_messages(txns, grace_ms).withColumn("dropped", F.col("dropped") | closed).persist()
        write_batch(marked.filter("dropped").select(*TXN_COLUMNS), out["late"], batch_id)
        write_batch(txns.agg(F.greatest(F.max(event_millis()), reached).alias("reached_ms")), out["clock"], batch_id)
        write_batch(marked.filter(~F.col("dropped") & event_millis().isNotNull()).select(
            *TXN_COLUMNS, F.timestamp_millis(event_millis()).alias("event_time")), out["messages"], batch_id)
        marked.unpersist()
    finally:
        parsed.unpersist()


def start_messages(messages: DataFrame, output_dir: str, checkpoint_dir: str, grace_ms: int = 5000,
                   available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the first step over a stream of raw messages."""
    return start(messages.writeStream.foreachBatch(
        lambda df, batch_id: process_txn_batch(df, batch_id, output_dir, grace_ms)), checkpoint_dir, available_now, processing_time)


def minute_summaries(messages: DataFrame, grace_ms: int = 5000) -> DataFrame:
    """Aggregates per user, location and minute; in update mode, those that changed."""
    return messages.withWatermark("event_time", f"{grace_ms} milliseconds").groupBy(
        "user_id", "occurred_location", F.window("event_time", "1 minute").alias("w")).agg(
        *summary_aggregates()).withColumn("_w", F.unix_millis("w.start"))


def write_changed_minutes(changed: DataFrame, batch_id: int, output_dir: str) -> None:
    """Write the new rows of the minutes that a batch has changed."""
    out, rows = _outputs(output_dir), finish_summary(changed).persist()
    try:
        write_batch(rows, out["summary"], batch_id)
        write_batch(txn_frequent_activity(rows), out["frequent"], batch_id)
    finally:
        rows.unpersist()


def start_summaries(spark: SparkSession, output_dir: str, checkpoint_dir: str, grace_ms: int = 5000,
                    available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the second step: ``summary`` and ``frequent`` from the ``messages`` of the first.

    Both receive upserts; :func:`final_summary` reads the latest version of each row.
    """
    changed = minute_summaries(follow(use_utc(spark), _outputs(output_dir)["messages"], MESSAGE_SCHEMA), grace_ms)
    return start(changed.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_changed_minutes(df, batch_id, output_dir)), checkpoint_dir, available_now, processing_time)


def final_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest version of every summary row written so far."""
    return read_latest(spark, _outputs(output_dir)["summary"], ["user_id", "occurred_location", "window_start"])

"""Continuous per-minute peak rate over a stream of raw log lines, in two steps.

:func:`start_log_lines` parses the lines, quarantines bad ones and routes those whose
minute had closed when they arrived to a late output. It decides by the largest time among
all earlier arrivals, so the outcome doesn't depend on where batches are cut.

:func:`start_log_peaks` counts the remaining lines per second in Spark's own state. Its
watermark closes a minute, which then comes out once, with its drill-down, and is forgotten.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans.logs import (LOG_COLUMNS, QUARANTINE_COLUMNS, classify_late_lines, drilldown_from_child_seconds,
                                  log_peak_rate, parse_log_lines, peaks_from_second_counts)
from eventlens.session import use_utc
from eventlens.streaming.batches import batch_path, follow, is_written, read_appended, start, write_batch

LINE_SCHEMA = ("line_id bigint, received_at timestamp, request_id string, ts timestamp, service string, "
               "service_ip string, method string, return_code string")


def _outputs(output_dir: str) -> dict[str, str]:
    return {name: os.path.join(output_dir, name) for name in ["lines", "late", "quarantine", "clock", "peaks", "drilldown"]}


def _minute_end_ms(ts: Column) -> Column:
    return (F.floor(F.unix_seconds(ts) / 60).cast("bigint") * 60 + 60) * 1000


def process_log_batch(batch: DataFrame, batch_id: int, output_dir: str, delay_ms: int = 1000) -> None:
    """Split one micro-batch of raw lines (line_id, received_at, line) into ``lines``, ``late`` and ``quarantine``.

    ``lines`` is written last; a repeated batch that has them is complete.
    """
    spark, out = use_utc(batch.sparkSession), _outputs(output_dir)
    if is_written(spark, out["lines"], batch_id):
        return
    before = spark.read.parquet(batch_path(out["clock"], batch_id - 1)).first()[0] if batch_id else None
    reached = F.lit(before).cast("bigint")
    parsed = parse_log_lines(batch).persist()
    try:
        write_batch(parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), out["quarantine"], batch_id)
        valid = parsed.filter(F.col("reason").isNull()).select(*LOG_COLUMNS)
        closed = F.coalesce(_minute_end_ms(F.col("ts")) - 1 <= reached - delay_ms, F.lit(False))
        marked = classify_late_lines(valid, delay_ms).withColumn("dropped", F.col("dropped") | closed).persist()
        write_batch(marked.filter("dropped").select(*LOG_COLUMNS), out["late"], batch_id)
        write_batch(valid.agg(F.greatest(F.max(F.unix_millis("ts")), reached).alias("reached_ms")), out["clock"], batch_id)
        write_batch(marked.filter("NOT dropped").select(*LOG_COLUMNS), out["lines"], batch_id)
        marked.unpersist()
    finally:
        parsed.unpersist()


def start_log_lines(lines: DataFrame, output_dir: str, checkpoint_dir: str, delay_ms: int = 1000,
                    available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the first step over a stream of raw lines."""
    return start(lines.writeStream.foreachBatch(lambda df, batch_id: process_log_batch(df, batch_id, output_dir, delay_ms)),
                 checkpoint_dir, available_now, processing_time)


def closed_second_counts(lines: DataFrame, delay_ms: int = 1000) -> DataFrame:
    """Requests per (minute, service, ip, method, code, second); all rows of a minute come out together once it closes."""
    keys = ["service", "service_ip", "method", "return_code"]
    return lines.withWatermark("ts", f"{delay_ms} milliseconds").groupBy(
        F.window("ts", "1 minute").alias("w"), *keys, F.unix_seconds("ts").alias("second")).agg(
        F.count(F.lit(1)).alias("n")).select(F.unix_seconds("w.start").alias("minute"), *keys, "second", "n")


def write_closed_minutes(counts: DataFrame, batch_id: int, output_dir: str) -> None:
    """Write peaks and drill-down of the minutes that a batch has closed."""
    out, counts = _outputs(output_dir), counts.persist()
    try:
        write_batch(peaks_from_second_counts(counts), out["peaks"], batch_id)
        write_batch(drilldown_from_child_seconds(counts), out["drilldown"], batch_id)
    finally:
        counts.unpersist()


def start_log_peaks(spark: SparkSession, output_dir: str, checkpoint_dir: str, delay_ms: int = 1000,
                    available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the second step: ``peaks`` and ``drilldown`` of closed minutes from the ``lines`` of the first."""
    counts = closed_second_counts(follow(use_utc(spark), _outputs(output_dir)["lines"], LINE_SCHEMA), delay_ms)
    return start(counts.writeStream.outputMode("append").foreachBatch(
        lambda df, batch_id: write_closed_minutes(df, batch_id, output_dir)), checkpoint_dir, available_now, processing_time)


def open_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lines of the minutes that are not out yet. Minutes close in order, so these lie after the last one written."""
    out = _outputs(output_dir)
    last = read_appended(spark, out["peaks"]).agg(F.max("window_end")).first()[0]
    lines = read_appended(spark, out["lines"])
    return lines if last is None else lines.filter(F.col("ts") >= F.lit(last))


def peaks_so_far(spark: SparkSession, output_dir: str) -> DataFrame:
    """Peaks of all minutes, those still open with the lines that have arrived."""
    return read_appended(spark, _outputs(output_dir)["peaks"]).unionByName(log_peak_rate(open_lines(spark, output_dir)))

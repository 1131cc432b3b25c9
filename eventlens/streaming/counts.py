"""Running counts kept by Spark's own checkpointed streaming aggregation.

The aggregation state lives in the checkpoint's state store, so a restart
counts every input row exactly once. Each micro-batch emits the counts it
changed (update mode); they are written under the batch id, and the latest
version of each key is the current count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import ascii_words
from eventlens.plans.shop import orders_over_100_sql, shop_line_ingest
from eventlens.streaming.batches import read_latest, write_batch


def _start(updates: DataFrame, path: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: write_batch(df, path, batch_id)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_word_count_stream(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                            available_now: bool = False) -> StreamingQuery:
    """Running count per word over a stream of text lines (file_name, line_no, line)."""
    words = (lines.filter(F.col("file_name").startswith("notes/"))
             .select(F.explode(ascii_words("line")).alias("word")))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, os.path.join(output_dir, "word_counts"), checkpoint_dir, available_now)


def current_word_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_latest(spark, os.path.join(output_dir, "word_counts"), ["word"])


def start_ingest_counter(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                         available_now: bool = False) -> StreamingQuery:
    """Rows seen per stream value of the shop-line stream, valid or not."""
    counts = lines.groupBy("stream").agg(F.count(F.lit(1)).alias("rows_seen"))
    return _start(counts, os.path.join(output_dir, "ingest_counts"), checkpoint_dir, available_now)


def current_ingest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_latest(spark, os.path.join(output_dir, "ingest_counts"), ["stream"])


def start_orders_over_100(lines: DataFrame, output_path: str, checkpoint_dir: str,
                          available_now: bool = False) -> StreamingQuery:
    """Append orders above 100, filtered through a SQL view over the parsed stream, to a Parquet folder."""
    filtered = orders_over_100_sql(shop_line_ingest(lines))
    writer = (filtered.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint_dir).option("path", output_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""Tables that streams write batch by batch.

Each micro-batch has its own folder ``batch_id=<id>``, so a batch that Spark repeats after a
stop replaces what it wrote before.
"""

from __future__ import annotations

import os
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def batch_path(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition ``batch_id=<id>`` of ``path``, replacing a previous attempt even by no rows."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def _file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def is_written(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether a batch was written completely. Streams that read ``path`` must not see it written again."""
    files, marker = _file_system(spark, os.path.join(batch_path(path, batch_id), "_SUCCESS"))
    return files.exists(marker)


def follow(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows written to ``path`` so far and from now on, as a stream; the table may still have to appear."""
    files, place = _file_system(spark, path)
    files.mkdirs(place)
    return spark.readStream.schema(f"{schema}, batch_id int").parquet(path).drop("batch_id")


def start(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool = False,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a stream: over what there is now, every ``processing_time``, or as fast as batches get done."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended batch by batch to ``path``, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The last written version of each key among rows upserted batch by batch to ``path``."""
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *cols)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in cols])

"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC.

    Day, hour and label computations are defined on UTC instants; the
    session zone decides how Spark renders and truncates timestamps.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def last_key_wins(spark: SparkSession) -> SparkSession:
    """Let maps built from JSON keep the last of repeated keys instead of failing."""
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder; where none is set, choose one in the warehouse, which all machines share."""
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return checkpoint_dir(spark)


def use_rocksdb_state(spark: SparkSession) -> SparkSession:
    """Keep the state of streams in RocksDB, which holds more than fits in memory and stores changes only."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return spark

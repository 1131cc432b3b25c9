"""Network stream sources: a text socket and a message-broker topic.

Both only describe the stream; nothing connects until a query starts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines read from a TCP socket, one row per line (column ``line``). For tests and demos:
    the socket source keeps no offsets and cannot replay after a failure."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
            .select(F.col("value").alias("line")))


def broker_options(servers: str, topic: str, group: str | None = None, starting: str = "latest",
                   extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Reader options for a Kafka-compatible broker: value-only strings from the given offsets."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}
    if group:
        options["kafka.group.id"] = group
    options.update(extra or {})
    return options


def broker_messages(spark: SparkSession, servers: str, topic: str, group: str | None = None,
                    starting: str = "latest", extra: Mapping[str, str] | None = None) -> DataFrame:
    """Messages of a broker topic as (ingest_id, received_at, payload), ready for the transaction parser.

    ``ingest_id`` combines partition and offset so that it is unique and
    rises with arrival within a partition. Needs the Kafka connector on the
    classpath.
    """
    raw = spark.readStream.format("kafka").options(**broker_options(servers, topic, group, starting, extra)).load()
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("ingest_id"),
        F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("payload"))

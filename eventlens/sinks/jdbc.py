"""Append DataFrames and micro-batches to a relational table through JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 1000,
                num_connections: int | None = None) -> None:
    """Append rows with multi-row inserts of ``batch_size``, at most ``num_connections`` at once."""
    out = df.coalesce(num_connections) if num_connections else df
    (out.write.format("jdbc").options(**properties).option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).mode("append").save())


def append_jdbc_stream(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                       checkpoint_dir: str) -> StreamingQuery:
    """Append each micro-batch of a stream to the table."""
    return (df.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda batch, _: append_jdbc(batch, url, table, properties)).start())

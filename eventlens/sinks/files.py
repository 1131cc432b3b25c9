"""Text-line outputs that are safe to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row to ``path``, replacing what an earlier run wrote there.

    Spark's commit protocol publishes the files only when the job succeeds,
    so a rerun after a failure leaves a single copy.
    """
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))

"""Line-oriented text files as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row per line: (file_name, line). Files are split across tasks like any text input."""
    df = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    return df.repartition(min_partitions) if min_partitions else df


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line with its 1-based number in its file: (file_name, line_no, line).

    Each file is read whole and split into lines, so this suits many files of
    bounded size; line ends LF, CRLF and CR are all recognised.
    """
    whole = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("text"))
    body = F.regexp_replace("text", r"(\r\n|\r|\n)$", "")
    lines = whole.select("file_name", F.posexplode(F.split(body, r"\r\n|\r|\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files arriving in a folder, as a stream: (file_name, line)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))

"""Print rows with a label, for debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def labelled(df: DataFrame, label: str) -> DataFrame:
    """Each row as the text '<label>> <row as JSON>'."""
    return df.select(F.concat(F.lit(f"{label}> "), F.to_json(F.struct(*df.columns))).alias("printed"))


def print_rows(df: DataFrame, label: str) -> None:
    """Print every row, labelled, on the executors' standard output (as each task finishes)."""
    def emit(rows):
        for row in rows:
            print(row["printed"])

    labelled(df, label).foreachPartition(emit)


def print_stream(df: DataFrame, label: str, checkpoint_dir: str) -> StreamingQuery:
    """Print each micro-batch of a stream to the console, labelled."""
    return (labelled(df, label).writeStream.format("console").option("truncate", "false")
            .option("checkpointLocation", checkpoint_dir).start())

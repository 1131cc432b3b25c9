"""Consecutive positions 1..n in a global sort order, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import ensure_checkpoint_dir


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows 1..n in ``order`` (which must be a total order).

    The sort range-partitions the rows; each row learns its partition and
    its index inside it from ``monotonically_increasing_id``. Per-partition
    counts (one row per partition) are prefix-summed and joined back. The
    sorted rows are checkpointed first: sorting again could cut the
    partitions elsewhere, and both uses must see the same ones.
    """
    sorted_df = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_p").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition of the sort, so this window is tiny.
    offsets = counts.select("_p", (F.sum("_cnt").over(Window.orderBy("_p").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    joined = sorted_df.join(F.broadcast(offsets), "_p")
    index_in_partition = F.col("_m") - F.shiftleft(F.col("_p").cast("bigint"), 33)
    return joined.select(
        (F.coalesce(F.col("_off"), F.lit(0)) + index_in_partition + 1).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns])

"""Write DataFrames as Parquet tables, one output per route when a job splits its rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``. Spark commits each task's files atomically, so a
    lost executor's retried task leaves no partial output behind."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_routes(df: DataFrame, route_col: str, outputs: Mapping[str, tuple[str, Sequence[str]]],
                 mode: str = "overwrite") -> None:
    """Write each route of ``df`` to its own table.

    ``outputs`` maps a route value to (path, columns). The routed rows are
    persisted once so that the input is read and parsed a single time; lost
    cached blocks are recomputed from lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for route, (path, columns) in outputs.items():
            write_table(kept.filter(F.col(route_col) == route).select(*columns), path, mode)
    finally:
        kept.unpersist()

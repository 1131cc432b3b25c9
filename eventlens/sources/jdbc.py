"""Parallel reads from a relational database through JDBC.

The connection (URL, user, password, driver) always comes from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_partitioned(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                     column: str = "id", num_partitions: int = 8, lower: int | None = None,
                     upper: int | None = None, key_column: str | None = None, key=None) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel range scans of ``column``.

    When the bounds are not given they are read with one small query. Rows
    outside the bounds are still read (by the first and last range), so the
    result is every row exactly once for any number of ranges. A key filter
    ``key_column = key`` is pushed into every range query.
    """
    if lower is None or upper is None:
        bounds = (spark.read.format("jdbc").options(**properties).option("url", url)
                  .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").load().first())
        lower = int(bounds["lo"]) if bounds and bounds["lo"] is not None else 0
        upper = int(bounds["hi"]) if bounds and bounds["hi"] is not None else 0
    df = (spark.read.format("jdbc").options(**properties).option("url", url).option("dbtable", table)
          .option("partitionColumn", column).option("lowerBound", str(lower))
          .option("upperBound", str(max(upper, lower + 1))).option("numPartitions", str(num_partitions)).load())
    if key_column is not None:
        df = df.filter(F.col(key_column) == F.lit(key))
    return df

"""CSV exports read as text columns, with the header naming the columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.schemas import USER_PRODUCT_ROWS, USER_PROFILES


def read_csv_text(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """Read CSV with every column as text. Values are kept as written: no inference, no trimming,
    and the text 'NULL' is not turned into a missing value here (the jobs decide per column)."""
    return (spark.read.schema(schema).option("header", str(header).lower()).option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_user_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The user-profile export: id, userId, userName, ... updateTime, all strings."""
    return read_csv_text(spark, path, USER_PROFILES)


def read_user_products(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """User purchase rows; header lines that appear as data are removed later by the jobs."""
    return read_csv_text(spark, path, USER_PRODUCT_ROWS, header=header)

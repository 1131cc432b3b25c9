"""Column expressions shared by the jobs: splitting, number checks, hashing, time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated once per row even when later filters test it.

    Catalyst pushes filters below projections by copying the projected
    expression into each condition, which for a costly expression (parsing
    JSON, splitting text) repeats the work per condition. A value produced by
    a generator stays above it: predicates on a generator's output are not
    pushed below the generator.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))

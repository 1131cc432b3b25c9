"""Registered SQL functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The 32-bit JVM string hash as a SQL expression over the UTF-16 code units of s.
STRING_HASH32_SQL = """
CASE WHEN s IS NULL THEN NULL
     WHEN length(s) = 0 THEN 0
     ELSE CAST(
       (aggregate(
          transform(sequence(0, CAST(length(hex(encode(s, 'UTF-16BE'))) / 4 AS INT) - 1),
                    i -> CAST(conv(substring(hex(encode(s, 'UTF-16BE')), i * 4 + 1, 4), 16, 10) AS BIGINT)),
          CAST(0 AS BIGINT),
          (acc, u) -> pmod(acc * 31 + u, 4294967296)) + 2147483648) % 4294967296 - 2147483648 AS INT)
END
"""


def register_string_hash(spark: SparkSession, name: str = "string_hash32") -> str:
    """Register ``name(s)`` as a temporary SQL function evaluated inside the JVM; returns the name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {STRING_HASH32_SQL}")
    return name


def register_weighted_average(spark: SparkSession, name: str = "weighted_avg") -> str:
    """Register ``name(score, weight)``: sum(score * weight) / sum(weight) over a group, NULL when the
    weight sum is 0; 64-bit sums. A vectorised pandas aggregate, for SQL users who need a named
    function; the jobs use the equivalent built-in expression, which also works on streams."""
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    def weighted_avg(score, weight):
        both = score.notna() & weight.notna()
        w = weight[both].astype("int64")
        total = int(w.sum())
        if total == 0:
            return None
        return float((score[both].astype("float64") * w).sum() / total)

    # Series in, scalar out: a grouped aggregate (hints set here, as this module defers annotations).
    weighted_avg.__annotations__ = {"score": pd.Series, "weight": pd.Series, "return": float}
    spark.udf.register(name, pandas_udf(weighted_avg, "double"))
    return name


def register_split_words(spark: SparkSession, name: str = "split_words") -> str:
    """Register the table function ``name(text)`` giving (pos, word, length) per space-separated token.

    Trailing spaces are dropped, inner empty tokens kept, an empty text gives
    one empty word and a text of only spaces none; use it with
    ``LEFT JOIN LATERAL`` to keep rows without words.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="pos int, word string, length int")
    class SplitWords:
        def eval(self, text: str):
            if text is None:
                return
            if text == "":
                yield 0, "", 0
                return
            stripped = text.rstrip(" ")
            if stripped == "":
                return
            for i, word in enumerate(stripped.split(" ")):
                yield i, word, len(word)

    spark.udtf.register(name, SplitWords)
    return name

"""Text-file jobs: word counts (exact, bucketed, top-k, approximate heavy hitters), words with
positions, access-log hours and duplicate removal.

Input rows are lines of files: (file_name, line_no, line). Prose lives under
``notes/`` and access logs under ``logs/``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import ascii_words, split_keep_inner


def notes(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_name").startswith("notes/"))


def access_logs(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_name").startswith("logs/"))


def words(lines: DataFrame) -> DataFrame:
    """One row per word of the prose files: maximal runs of non-white-space characters."""
    return notes(lines).select(F.explode(ascii_words("line")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences per word, case-sensitive; counting combines map-side."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def write_word_count(lines: DataFrame, path: str) -> None:
    """Write the counts sorted by count (largest first, then word)."""
    word_count(lines).orderBy(F.col("count").desc(), "word").write.mode("overwrite").parquet(path)


def word_top_k(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words; ties by word in binary order."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_count(lines).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def first_char_bucket(word: str = "word"):
    """0 for a first character a-i, 1 for j-q, 2 for anything else (the empty word included)."""
    first = F.substring(F.col(word), 1, 1)
    return (F.when(first.rlike("^[a-i]$"), F.lit(0)).when(first.rlike("^[j-q]$"), F.lit(1))
            .otherwise(F.lit(2)).cast("int"))


def word_count_bucketed(lines: DataFrame) -> DataFrame:
    """Word counts with their first-character bucket."""
    return word_count(lines).withColumn("bucket", first_char_bucket())


def write_word_count_buckets(lines: DataFrame, path: str) -> None:
    """Write three outputs ``bucket=0..2`` of 'word<TAB>count' lines sorted by word in binary order.

    Rows are range-partitioned by (bucket, word) and sorted within each
    partition, so every bucket folder holds part files whose concatenation in
    name order is sorted.
    """
    counted = word_count_bucketed(lines)
    text = F.concat_ws("\t", F.col("word"), F.col("count").cast("string")).alias("value")
    (counted.repartitionByRange("bucket", "word").sortWithinPartitions("bucket", "word")
     .select("bucket", text).write.mode("overwrite").partitionBy("bucket").text(path))


def split_words(lines: DataFrame) -> DataFrame:
    """Prose lines split on single spaces with positions and lengths; a line without words gives NULLs.

    Trailing spaces are removed first; leading and inner empty tokens stay,
    an empty line gives one empty word and a line of only spaces gives none.
    """
    tokens = notes(lines).select("file_name", "line_no", F.posexplode_outer(split_keep_inner("line", " ")).alias(
        "pos", "word"))
    return tokens.select("file_name", "line_no", F.col("pos").cast("int"), "word",
                         F.length("word").cast("int").alias("length"))


def access_log_hourly(lines: DataFrame) -> DataFrame:
    """Access-log lines per hour of day, all days pooled; lines without a valid time are skipped."""
    field = F.get(F.split(F.col("line"), " ", -1), 3)
    shaped = field.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    ts = F.when(shaped, F.try_to_timestamp(field, F.lit("dd/MM/yyyy:HH:mm:ss")))
    return (access_logs(lines).select(F.date_format(ts, "HH").alias("hour")).filter(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("request_count")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Exact duplicate rows removed."""
    return lines.select("file_name", "line_no", "line").distinct()


def word_heavy_hitters(lines: DataFrame, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Words with count >= support x N, with counts over-estimated by at most error x N.

    Spark's frequent-items sketch keeps a bounded number of words per task whatever the vocabulary. No word below
    (support - error) x N is reported.
    """
    most, tracked = math.ceil(1 / (support - error)), math.ceil(4 / error)
    found = words(lines).agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"))
    return found.select("n", F.explode("top").alias("t")).filter(F.col("t.count") >= support * F.col("n")).select(
        F.col("t.item").alias("word"), F.col("t.count").alias("est_count"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

WORDS_CTE = """
words AS (
  SELECT unnest(list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f\\x0B]+'), lambda w: w <> '')) AS word
  FROM text_lines WHERE starts_with(file_name, 'notes/')
)
"""

WORD_COUNT_SQL = "WITH " + WORDS_CTE + "SELECT word, count(*) AS count FROM words GROUP BY word"

WORD_TOP_K_SQL = "WITH " + WORDS_CTE + """
, counted AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counted ORDER BY count DESC, word LIMIT 20
"""

WORD_COUNT_BUCKETED_SQL = "WITH " + WORDS_CTE + """
SELECT word, count(*) AS count,
       CASE WHEN regexp_full_match(substring(word, 1, 1), '[a-i]') THEN 0
            WHEN regexp_full_match(substring(word, 1, 1), '[j-q]') THEN 1 ELSE 2 END AS bucket
FROM words GROUP BY word
"""

SPLIT_WORDS_SQL = """
WITH tokens AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM text_lines WHERE starts_with(file_name, 'notes/')
), padded AS (
  SELECT file_name, line_no, len(t) AS n, CASE WHEN len(t) = 0 THEN [NULL::VARCHAR] ELSE t END AS t FROM tokens
)
SELECT file_name, line_no,
       CAST(CASE WHEN n = 0 THEN NULL ELSE generate_subscripts(t, 1) - 1 END AS INTEGER) AS pos,
       unnest(t) AS word, CAST(length(unnest(t)) AS INTEGER) AS length
FROM padded
"""

ACCESS_LOG_HOURLY_SQL = """
WITH f AS (
  SELECT string_split(line, ' ')[4] AS field FROM text_lines WHERE starts_with(file_name, 'logs/')
), t AS (
  SELECT try_strptime(field, '%d/%m/%Y:%H:%M:%S') AS ts FROM f
  WHERE regexp_full_match(field, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT strftime(ts, '%H') AS hour, count(*) AS request_count FROM t WHERE ts IS NOT NULL GROUP BY 1
"""

DISTINCT_LINES_SQL = """
SELECT DISTINCT file_name, line_no, line FROM text_lines
"""

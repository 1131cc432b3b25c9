"""Quality rules: document statistics, and a log-likelihood ratio between trusted text and the whole corpus.

Word n-grams (single words and pairs) are hashed into a fixed number of
buckets. Two multinomials over the buckets are counted, one over trusted
documents and one over every document of the corpus. A document's score is the
mean over its n-grams of log(trusted share / corpus share): text made of
n-grams that trusted documents hardly use scores far below zero, ordinary text
close to it. A document stays when it passes the base rules and its score
reaches a fixed threshold, so the verdict does not change from run to run.

Everything is built from Spark SQL functions. Statistics are computed inside
the row, whatever its length; scores are summed inside each task before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import compute_once

WHITE_SPACE = " \t\n\r\f\u000b"
#: Hash buckets of the two multinomials; their table is broadcast.
BUCKETS = 1 << 18
#: Most trusted documents that the target multinomial is counted on, those with the smallest hashes of their ids.
MAX_TRUSTED = 20_000
#: Counts added to the trusted and to the expected count of every bucket.
PRIOR = 5.0
#: Least mean log-ratio (nats per n-gram) of a document that stays.
THRESHOLD = -0.1
#: Words of the windows whose repetition is counted.
REPEAT_WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; NULL counts as empty."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _joined(hashes: Column, lag: int) -> Column:
    """Hashes of the pairs (i, i + lag): from windows of ``lag`` items, those of windows twice as long."""
    n = F.greatest(F.size(hashes) - lag, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(lag + 1), n), lambda a, b: F.xxhash64(a, b))


def _covered(windows: Column) -> Column:
    """Words that lie in windows whose hash occurs more than once."""
    def repeated(ranked: Column) -> Column:
        same = lambda x, other: F.coalesce(x["h"] == F.get(ranked, other)["h"], F.lit(False))
        marked = F.transform(ranked, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["k"]))
        return F.sort_array(F.filter(marked, lambda k: k.isNotNull()))

    ranked = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(
        _let(ranked, repeated), start,
        lambda acc, k: F.struct((k + REPEAT_WINDOW).alias("end"),
                                (acc["words"] + k + REPEAT_WINDOW - F.greatest(acc["end"], k)).alias("words")),
        lambda acc: acc["words"])


def _repeated_words(words: Column) -> Column:
    """Words in windows of ``REPEAT_WINDOW`` words found more than once in the text, the first one included.

    Windows of four words are tested first: without a repeated one there is no longer one either.
    """
    fours = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: _let(_joined(one, 1), lambda two: _joined(two, 2)))
    return _let(fours, lambda f: F.when(F.size(F.array_distinct(f)) == F.size(f), F.lit(0)).otherwise(
        _let(_joined(f, 4), _covered)))


def _grams(rows: DataFrame, buckets: int) -> DataFrame:
    """One row per word of ``_words`` with the buckets of the word and of the pair that it starts.

    A row without words gives one row without buckets; the last word starts no pair.
    """
    spread = rows.select("*", F.posexplode_outer("_words").alias("_at", "_word"))
    after = F.get("_words", F.col("_at") + 1)
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")
    return spread.select(*[c for c in rows.columns if c != "_words"],
                         F.when(F.col("_word").isNotNull(), bucket("_word")).alias("_one"),
                         F.when(after.isNotNull(), bucket("_word", after)).alias("_two"))


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               buckets: int = BUCKETS, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """Per bucket log(trusted share / corpus share), shrunk towards 0 where the counts tell little.

    The trusted count of a bucket is compared with the count expected from the
    corpus; ``PRIOR`` is added to both, so that rare n-grams weigh nothing.

    ``trusted`` lists ids of trusted documents; at most ``max_trusted`` of them are used. The corpus
    side counts all documents. Buckets that no document uses are left out.
    """
    chosen = trusted.select(F.col(id_col).alias("_trusted")).filter("_trusted is not null").distinct().orderBy(
        F.xxhash64("_trusted"), "_trusted").limit(max_trusted)
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_trusted"), "left").select(
        F.col("_trusted").isNotNull().cast("bigint").alias("_own"), F.col(text_col).alias("_text"))
    grams = _grams(compute_once(rows, "_words", words(F.col("_text"))).drop("_text"), buckets).select(
        "_own", F.explode(F.array("_one", "_two")).alias("bucket")).filter("bucket is not null")
    counts = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("_all"), F.sum("_own").alias("_target"))
    totals = counts.agg(F.sum("_all").alias("_all_sum"), F.sum("_target").alias("_target_sum"))
    expected = F.col("_all") / F.col("_all_sum") * F.col("_target_sum")
    ratio = F.when(F.col("_target_sum") > 0, F.log((F.col("_target") + PRIOR) / (expected + PRIOR))).otherwise(
        F.lit(0.0))
    return counts.join(F.broadcast(totals)).select("bucket", ratio.alias("ratio"))


def judge_documents(docs: DataFrame, ratios: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD, buckets: int = BUCKETS) -> DataFrame:
    """One row per row of ``docs``: id, statistics, score and verdict.

    n_words, word_chars (code points in words), n_symbols (characters of ``#*$%&|<>``), n_dup_lines
    (lines with a word that equal an earlier one), n_repeat_words (words in eight-word windows found
    more than once), base_failed (under 20 words, or over 30 % of them repeated), score (0 without
    words) and kept. Missing texts count as empty; rows with equal ids are judged each on their own.
    """
    return _judged(docs, ratios, [id_col], text_col, threshold, buckets)


def _judged(docs: DataFrame, ratios: DataFrame, id_cols: list[str], text_col: str, threshold: float,
            buckets: int = BUCKETS) -> DataFrame:
    """``judge_documents`` for ids of one or more columns."""
    ids = [f"_id{k}" for k in range(len(id_cols))]
    text = F.coalesce(F.col("_text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    rows = compute_once(docs.select(*[F.col(c).alias(i) for c, i in zip(id_cols, ids)], F.col(text_col).alias("_text")),
                        "_words", words(F.col("_text"))).select(
        F.monotonically_increasing_id().alias("_row"), *ids, "_words",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("bigint").alias("n_repeat_words"))
    facts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    one = F.broadcast(ratios.select(F.col("bucket").alias("_one"), F.col("ratio").alias("_r1")))
    two = F.broadcast(ratios.select(F.col("bucket").alias("_two"), F.col("ratio").alias("_r2")))
    # The statistics go along as plain columns: sums and first values of such stay in hash aggregation, as do ids that are
    # numbers. Text or binary ids would have a row per word sorted.
    scored = _grams(rows, buckets).join(one, "_one", "left").join(two, "_two", "left").groupBy("_row").agg(
        *[F.first(c).alias(c) for c in [*ids, *facts]],
        F.sum(F.coalesce("_r1", F.lit(0.0)) + F.coalesce("_r2", F.lit(0.0))).alias("_sum"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return scored.select(*[F.col(i).alias(c) for c, i in zip(id_cols, ids)], *facts, (F.col("_sum") / F.greatest(
        2 * F.col("n_words") - 1, F.lit(1))).alias("score"), failed.alias("base_failed")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def keep_good_documents(docs: DataFrame, ratios: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns.

    Verdicts are matched by text, which alone decides them, so ids may be missing or repeat. The two halves of a
    text's hash are numbers, and kept ones are looked up in a table per task, so neither words nor texts are sorted.
    """
    digest = F.md5(F.coalesce(text_col, F.lit("")))
    halves = {f"_hash{k}": F.conv(F.substring(digest, 16 * k + 1, 16), 16, -10).cast("bigint") for k in range(2)}
    keyed = docs.withColumns(halves)
    kept = _judged(keyed, ratios, list(halves), text_col, threshold).filter("kept").select(*halves)
    return keyed.join(kept.hint("shuffle_hash"), list(halves), "left_semi").select(*docs.columns)

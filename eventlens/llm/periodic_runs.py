"""Runs of words that repeat with a period, such as a sentence written over and over.

A run is a stretch of words in which every word equals the one ``q`` before it, with
``q`` its smallest period and four rounds of it or more (six words at least), and
which no neighbouring word extends.

Words are matched along diagonals: word ``i`` lies on the diagonal of lag ``q`` when
it equals word ``i - q``, and each further word of a diagonal adds one to its match
length. Where a diagonal ends, a run comes out if the match was long enough. Most
diagonals can't become runs and are never opened:

- a word of a run occurs in it four times or more, and any ``m`` words of it, with
  ``m`` up to its period, occur three times or more;
- of the earlier occurrences of the ``m`` words ending at a word, only the latest can
  lie at the smallest period ``q``, if ``m`` is ``q`` or more.

So for periods from ``m / 2`` to ``m - 1`` each word adds to one diagonal at most, and
with ``m`` doubling, a text of n words takes n log n steps, whatever it repeats.

Missing texts and texts without words have no runs and nothing left. Every row is
taken by itself, so repeated ids don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from eventlens.llm.text_blocks import text_runs

LEAST_ROUNDS, LEAST_WORDS = 4, 6
RUNS = ArrayType(StructType([StructField(c, LongType()) for c in ("start", "length", "period")]))


def earlier_occurrences(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place (ascending) a number for its key, the lag to the latest earlier place with that key (0: none),
    and how often the key occurs."""
    _, number, counts = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.argsort(number, kind="stable")
    lag = np.zeros(len(keys), np.int64)
    same = number[order[1:]] == number[order[:-1]]
    lag[order[1:][same]] = (places[order[1:]] - places[order[:-1]])[same]
    return number, lag, counts[number]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs in texts that lie one after the other as word numbers.

    Runs are ordered by start, then period. No run crosses the bounds of a text.
    """
    n = len(words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places = np.arange(n)
    number, _, counts = earlier_occurrences(text * (int(words.max(initial=0)) + 1) + words, places)
    found, m = [], 1
    while True:
        # Of the m words that end at each place: their number, -1 where they can't lie in a run.
        grams = np.full(n, -1, np.int64)
        often = counts >= (LEAST_ROUNDS if m == 1 else LEAST_ROUNDS - 1)
        grams[places[often]] = number[often]
        places = places[often]
        places = places[places >= m]
        places = places[grams[places - m] >= 0]
        if not len(places):
            break
        number, lag, counts = earlier_occurrences(grams[places - m] * (int(grams.max()) + 1) + grams[places], places)
        m *= 2
        on = (lag >= m // 2) & (lag < m)
        place, lag = places[on], lag[on]
        opens = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(lag, prepend=0) != 0))
        matched, period = np.diff(np.append(opens, len(place))), lag[opens]
        start, length = place[opens] - period - m + 1, matched + period + m - 1
        long = length >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * period)
        found.append(np.stack([start[long], length[long], period[long]]))
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def repeated_words(n: int, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which of n words a run contains after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change[:-1]) > 0


def mark_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start, length, period by start, then period; words count from 0) and ``collapsed``.

    ``collapsed`` holds the words, joined by one space, without those that a run contains after its first period.
    """
    def mark(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            first = 0
            for texts in text_runs(batch.column(text_col)):
                numbers: dict[bytes, int] = {}
                split = [text.encode().split() for text in texts]
                words = np.array([numbers.setdefault(w, len(numbers)) for each in split for w in each], np.int64)
                bounds = np.cumsum([0, *map(len, split)])
                start, length, period = find_runs(words, bounds)
                dropped = repeated_words(len(words), start, length, period)
                held = np.searchsorted(start, bounds)  # where the runs of each text begin
                left = []
                for each, a, b, some in zip(split, bounds[:-1], bounds[1:], np.diff(held)):
                    each = [w for w, gone in zip(each, dropped[a:b].tolist()) if not gone] if some else each
                    left.append(b" ".join(each))
                start -= np.repeat(bounds[:-1], np.diff(held))
                rows = batch.slice(first, len(texts))
                first += len(texts)
                runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)],
                                                  ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.ListArray.from_arrays(pa.array(held.astype(np.int32)), runs),
                     pa.array(left, pa.binary()).cast(pa.string())], [*kept, "runs", "collapsed"])

    rows = docs.drop(*({"runs", "collapsed"} - {text_col}))
    kept = [c for c in rows.columns if c not in ("runs", "collapsed")]
    fields = [f for f in rows.schema.fields if f.name in kept]
    return rows.mapInArrow(mark, StructType([*fields, StructField("runs", RUNS), StructField("collapsed", StringType())]))


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of runs, its longest run, and hashes of all runs and of what is left without them.

    Of equally long runs the first, then that with the smallest period counts as the longest.
    """
    marked = mark_runs(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_text")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))), "")
    return marked.select(
        F.col("_id").alias(id_col), F.size("runs").cast("bigint").alias("n_runs"), longest.alias("_longest"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        id_col, "n_runs", (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")

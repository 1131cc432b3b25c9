"""Running (prefix) aggregates in arrival order that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task; a key with a third of the rows would then pin a third of the data
on one core. Here each key's rows are cut into chunks by an arrival-time
bucket that never decreases along the order:

1. within each (key, chunk) a window computes the running value;
2. per (key, chunk) the chunk total is aggregated (map-side combinable);
3. a window over the small chunk table gives each chunk the total of all
   earlier chunks of its key;
4. both are combined per row.

The rows are shuffled once, by (key, chunk); only the chunk table, whose
size grows with time span and not with volume, is shuffled by key. The
same routine with no key computes global prefixes (watermarks, as-of
lookups) without a single-partition window over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of an arrival-time chunk when rows are keyed (per user, per
# product). Choose it so that the hottest key's rows in one chunk fit
# comfortably in one task: about span x (rows per task / rows of the hottest key).
DEFAULT_CHUNK_SECONDS = 60
# Default width for prefixes over all rows (watermarks, as-of lookups): every
# row of a chunk meets in one task, so chunks are finer; the chunk table, one
# row per second of arrival, is itself cut into spans of this many chunks, so that
# only one row per span (a day of seconds) meets in a single task.
GLOBAL_CHUNK_SECONDS = 1
CHUNKS_PER_SPAN = 86_400


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: ``kind`` is 'sum', 'max' or 'min' over ``value``."""

    name: str
    kind: str
    value: Column


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def arrival_chunk(ts: str | Column, seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Bucket number of an arrival timestamp; never decreases as arrival time grows."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / (seconds * 1_000_000)).cast("bigint")


def _combine(kind: str, before: Column, inside: Column) -> Column:
    if kind == "sum":
        return F.when(before.isNull(), inside).when(inside.isNull(), before).otherwise(before + inside)
    if kind == "max":
        return F.greatest(before, inside)
    return F.least(before, inside)


def _before(df: DataFrame, keys: Sequence[str], order: str, totals: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add for each (kind, value, name) the aggregate of ``value`` over the key's earlier rows."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.select("*", *[_AGG[kind](value).over(w).alias(name) for kind, value, name in totals])


def prefix_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     prefixes: Sequence[Prefix], chunk: Column, include_current: bool = True,
                     chunks_per_span: int = CHUNKS_PER_SPAN) -> DataFrame:
    """Add one column per :class:`Prefix`: its aggregate over the key's rows up to this row.

    ``order`` must be a total order within a key and ``chunk`` must never
    decrease along it. With ``include_current=False`` the current row is
    left out (the value over strictly earlier rows; NULL for the first).
    Keys must be non-NULL. Without keys the chunk table gets its own prefixes
    span by span, ``chunks_per_span`` chunks each.
    """
    keys = list(keys)
    part = [*keys, "_chunk"]
    upper = Window.currentRow if include_current else -1
    w_in = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    out = df.withColumn("_chunk", chunk)
    for p in prefixes:
        out = out.withColumn(f"_v_{p.name}", p.value)
    out = out.select("*", *[_AGG[p.kind](f"_v_{p.name}").over(w_in).alias(f"_in_{p.name}") for p in prefixes])
    chunk_tbl = out.groupBy(*part).agg(*[_AGG[p.kind](f"_v_{p.name}").alias(f"_c_{p.name}") for p in prefixes])
    if not keys:
        chunk_tbl = chunk_tbl.withColumn("_span", F.floor(F.col("_chunk") / chunks_per_span))
    totals = [(p.kind, f"_c_{p.name}", f"_b_{p.name}") for p in prefixes]
    within = _before(chunk_tbl, keys or ["_span"], "_chunk", totals)
    if not keys:
        spans = chunk_tbl.groupBy("_span").agg(*[_AGG[kind](value).alias(value) for kind, value, _ in totals])
        earlier = _before(spans, [], "_span", [(kind, value, f"_s{name}") for kind, value, name in totals])
        within = within.join(earlier.select("_span", *[f"_s{name}" for _, _, name in totals]), "_span", "left").withColumns(
            {name: _combine(kind, F.col(f"_s{name}"), F.col(name)) for kind, _, name in totals})
    chunk_tbl = within.select(*part, *[name for _, _, name in totals])
    joined = out.join(chunk_tbl, part, "left")
    result = joined.select(
        *[c for c in df.columns],
        *[_combine(p.kind, F.col(f"_b_{p.name}"), F.col(f"_in_{p.name}")).alias(p.name) for p in prefixes],
    )
    return result


def running_count(name: str = "n") -> Prefix:
    """Rows of the key so far (the row number in the order when the current row is included)."""
    return Prefix(name, "sum", F.lit(1).cast("bigint"))


def latest_before(name: str, order_struct: Column, value: Column, when: Column | None = None) -> Prefix:
    """The value of the latest earlier row (optionally only rows where ``when`` holds).

    Implemented as the max of struct(order..., value): associative, so it
    combines across chunks. Read the value with ``col(name)['v']``.
    """
    s = F.struct(order_struct.alias("o"), value.alias("v"))
    if when is not None:
        s = F.when(when, s)
    return Prefix(name, "max", s)

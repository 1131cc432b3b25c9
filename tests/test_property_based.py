"""Property tests: generated inputs compared with direct Python computations."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.functions.text import split_keep_inner
from eventlens.operators.intervals import interval_sessions
from eventlens.operators.running import Prefix, arrival_chunk, prefix_aggregate, running_count

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_expected(text: str, sep: str) -> list[str]:
    """Split dropping trailing empty fields; an empty text is one empty field."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "b", ",", " ", "é", "\t"]), max_size=12), min_size=1,
                max_size=30))
def test_split_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(split_keep_inner("s", ",")).collect()]
    assert got == [split_expected(t, ",") for t in texts]


rows_strategy = st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 600), st.integers(-50, 50)),
                         min_size=1, max_size=80)


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 7, 60, 10_000]))
def test_prefix_aggregate_matches_a_direct_fold(spark, rows, width):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(i, k, base + dt.timedelta(seconds=t), v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, k string, ts timestamp, v bigint").repartition(3)
    out = prefix_aggregate(df, ["k"], ["ts", "seq"],
                           [Prefix("total", "sum", F.col("v")), Prefix("top", "max", F.col("v")), running_count("n")],
                           arrival_chunk("ts", width))
    got = {r.seq: (r.total, r.top, r.n) for r in out.collect()}
    before = prefix_aggregate(df, [], ["ts", "seq"], [Prefix("prev_max", "max", F.col("v"))],
                              arrival_chunk("ts", width), include_current=False)
    got_global = {r.seq: r.prev_max for r in before.collect()}
    expected, expected_global = {}, {}
    state, seen = {}, None
    for seq, k, ts, v in sorted(data, key=lambda r: (r[2], r[0])):
        total, top, n = state.get(k, (0, None, 0))
        state[k] = (total + v, v if top is None else max(top, v), n + 1)
        expected[seq] = state[k]
        expected_global[seq] = seen
        seen = v if seen is None else max(seen, v)
    assert got == expected
    assert got_global == expected_global


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "a"]), st.integers(0, 300), st.sampled_from([0, 1, 5, 90])),
                min_size=1, max_size=60), st.sampled_from([1, 10, 1000]))
def test_interval_sessions_match_a_direct_fold(spark, rows, width):
    data = [(i, k, start, start + size) for i, (k, start, size) in enumerate(rows)]
    df = spark.createDataFrame(data, "n int, k string, s long, e long").repartition(3)
    tagged = interval_sessions(df, ["k"], "s", "e", "n", F.floor(F.col("s") / width))
    expected, reach, opened = {}, {}, {}
    for n, k, start, end in sorted(data, key=lambda r: (r[2], r[0])):
        if k not in reach or start > reach[k]:
            opened[k] = (start, n)
        reach[k] = max(end, reach.get(k, end))
        expected[n] = opened[k]
    assert {r.n: tuple(r.session_id) for r in tagged.collect()} == expected


def test_prefixes_without_keys_cross_spans(spark):
    rows = [(i, i // 2, (i * 37) % 11) for i in range(60)]
    df = spark.createDataFrame(rows, "n int, chunk long, v long").repartition(4)
    got = prefix_aggregate(df, [], ["n"], [Prefix("total", "sum", F.col("v")), Prefix("top", "max", F.col("v"))],
                           F.col("chunk"), include_current=False, chunks_per_span=4)
    expected = [(i, sum(v for _, _, v in rows[:i]) if i else None, max((v for _, _, v in rows[:i]), default=None))
                for i in range(60)]
    assert [tuple(r) for r in got.select("n", "total", "top").orderBy("n").collect()] == expected

"""Stream jobs replayed from files equal their batch forms, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eventlens.plans import logs, shop, text, transactions
from eventlens.schemas import LOG_LINES, SHOP_LINES, TEXT_LINES, TXN_JSON
from eventlens.session import last_key_wins, use_utc
from eventlens.sources.tables import read_table
from eventlens.streaming import batches, counts, log_peak, txn_summary
from tests.compare import spark_rows
from tests.rows import log_lines

SLICES = 5


def _replay_files(src: str, dest: str, order: list[str], slices: int = SLICES) -> list[str]:
    """Split a table into ``slices`` Parquet files in arrival order; return their paths, oldest first."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order]))
    size = -(-table.num_rows // slices)
    paths = []
    for i in range(slices):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _publish(paths: list[str], folder: str, start: int) -> None:
    """Move files into the watched folder with rising modification times."""
    for i, path in enumerate(paths):
        target = os.path.join(folder, os.path.basename(path))
        os.replace(path, target)
        os.utime(target, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def _run(spark, start_fn, schema, source_dir, order, output_dir, checkpoint):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
    query = start_fn(stream, output_dir, checkpoint)
    query.awaitTermination(300)
    assert query.exception() is None


def _replay_twice(spark, table, schema, order, start_fn, mid_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    staged, watched = os.path.join(work, "staged"), os.path.join(work, "watched")
    os.makedirs(staged)
    os.makedirs(watched)
    paths = _replay_files(os.path.join(mid_dir, f"{table}.parquet"), staged, order)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    _publish(paths[:2], watched, 0)
    _run(spark, start_fn, schema, watched, order, out, ckpt)
    _publish(paths[2:], watched, 10)
    _run(spark, start_fn, schema, watched, order, out, ckpt)
    return out


def _in_two_steps(first, second):
    """A job whose second stream reads what the first has written."""
    def begin(stream, out, checkpoint):
        query = first(stream, out, f"{checkpoint}-1", available_now=True)
        query.awaitTermination(300)
        assert query.exception() is None
        return second(stream.sparkSession, out, f"{checkpoint}-2", available_now=True)
    return begin


def test_log_peak_stream_equals_batch(spark, mid_dir):
    use_utc(spark)
    out = _replay_twice(spark, "log_lines", LOG_LINES, ["received_at", "line_id"],
                        _in_two_steps(log_peak.start_log_lines, log_peak.start_log_peaks), mid_dir)
    rows = logs.log_ingest(read_table(spark, mid_dir, "log_lines"))
    expected = logs.log_peak_stream_result(rows)
    assert spark_rows(log_peak.peaks_so_far(spark, out)) == spark_rows(expected)
    closed = batches.read_appended(spark, os.path.join(out, "peaks"))
    assert 0 < log_peak.open_lines(spark, out).count() < closed.agg({"total_count": "sum"}).first()[0]
    kept = logs.classify_late_lines(rows).filter("NOT dropped").drop("watermark", "dropped")
    drill = batches.read_appended(spark, os.path.join(out, "drilldown")).unionByName(
        logs.log_peak_drilldown(log_peak.open_lines(spark, out)))
    assert spark_rows(drill) == spark_rows(logs.log_peak_drilldown(kept))
    late = batches.read_appended(spark, os.path.join(out, "late"))
    assert late.count() == logs.classify_late_lines(rows).filter("dropped").count()


def test_txn_summary_stream_equals_batch(spark, mid_dir):
    use_utc(spark)
    last_key_wins(spark)
    out = _replay_twice(spark, "txn_json", TXN_JSON, ["received_at", "ingest_id"],
                        _in_two_steps(txn_summary.start_messages, txn_summary.start_summaries), mid_dir)
    txns = transactions.txn_ingest(read_table(spark, mid_dir, "txn_json"))
    expected = transactions.txn_summary_stream_result(txns)
    got = txn_summary.final_summary(spark, out)
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_word_count_stream_equals_batch(spark, mid_dir):
    out = _replay_twice(spark, "text_lines", TEXT_LINES, ["file_name", "line_no"],
                        lambda s, o, c: counts.start_word_count_stream(s, o, c, available_now=True), mid_dir)
    expected = text.word_count(read_table(spark, mid_dir, "text_lines"))
    assert spark_rows(counts.current_word_counts(spark, out)) == spark_rows(expected)


def test_ingest_counter_counts_each_row_once(spark, mid_dir):
    out = _replay_twice(spark, "shop_lines", SHOP_LINES, ["received_at", "seq"],
                        lambda s, o, c: counts.start_ingest_counter(s, o, c, available_now=True), mid_dir)
    expected = shop.ingest_counts(read_table(spark, mid_dir, "shop_lines"))
    assert spark_rows(counts.current_ingest_counts(spark, out)) == spark_rows(expected)


def test_sql_over_stream_appends_filtered_orders(spark, mid_dir):
    use_utc(spark)
    out = _replay_twice(spark, "shop_lines", SHOP_LINES, ["received_at", "seq"],
                        lambda s, o, c: counts.start_orders_over_100(s, os.path.join(o, "orders"), c,
                                                                     available_now=True), mid_dir)
    expected = shop.orders_over_100_sql(shop.shop_line_ingest(read_table(spark, mid_dir, "shop_lines")))
    got = spark.read.parquet(os.path.join(out, "orders"))
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


@pytest.mark.parametrize("delay", [-1])
def test_negative_delay_is_rejected(spark, delay):
    from eventlens.operators.lateness import with_watermark
    df = spark.createDataFrame([(1, 1)], "a int, b int")
    with pytest.raises(ValueError):
        with_watermark(df, "a", ["b"], "b", delay)


def _typed_order_files(spark, mid_dir, dest, slices=3):
    """Parsed orders in event-time order, as Parquet files (oldest first)."""
    import pandas as pd

    ordered = shop.orders(shop.shop_line_ingest(read_table(spark, mid_dir, "shop_lines"))).select(
        "seq", "user_id", "product_name", "amount", "event_ms", "event_time").toPandas()
    ordered = ordered.sort_values(["event_ms", "seq"]).reset_index(drop=True)
    ordered["event_time"] = pd.to_datetime(ordered["event_ms"], unit="ms", utc=True)
    size = -(-len(ordered) // slices)
    paths = []
    for i in range(slices):
        path = os.path.join(dest, f"orders-{i:03d}.parquet")
        ordered.iloc[i * size:(i + 1) * size].to_parquet(path, index=False, coerce_timestamps="us")
        paths.append(path)
    return paths, ordered


def test_deadline_stream_equals_batch(spark, mid_dir):
    import pandas as pd

    from eventlens.plans import timers as timer_plans
    from eventlens.streaming import timers

    use_utc(spark)
    work = tempfile.mkdtemp(prefix="deadline-")
    staged, watched = os.path.join(work, "staged"), os.path.join(work, "watched")
    os.makedirs(staged)
    os.makedirs(watched)
    paths, ordered = _typed_order_files(spark, mid_dir, staged)
    # A made-up order far in the future moves the watermark past every pending timer.
    closing = pd.DataFrame({"seq": [-1], "user_id": ["~closing"], "product_name": ["-"], "amount": [0.0],
                            "event_ms": [int(ordered["event_ms"].max()) + 10 ** 9],
                            "event_time": [pd.Timestamp(int(ordered["event_ms"].max()) + 10 ** 9, unit="ms",
                                                        tz="UTC")]})
    closing_path = os.path.join(staged, "orders-999.parquet")
    closing.to_parquet(closing_path, index=False, coerce_timestamps="us")
    _publish(paths + [closing_path], watched, 0)
    schema = "seq bigint, user_id string, product_name string, amount double, event_ms bigint, event_time timestamp"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watched)
    out = os.path.join(work, "out")
    query = timers.start_to_parquet(timers.deadlines(stream), out, os.path.join(work, "ckpt"), available_now=True)
    query.awaitTermination(300)
    # One more batch lets the advanced watermark fire the timers.
    query = timers.start_to_parquet(timers.deadlines(stream), out, os.path.join(work, "ckpt"), available_now=True)
    query.awaitTermination(300)
    got = spark.read.parquet(out).filter("user_id <> '~closing'")
    events = shop.shop_line_ingest(read_table(spark, mid_dir, "shop_lines"))
    expected = timer_plans.keyed_deadline(events)
    assert spark_rows(got) == spark_rows(expected)


def test_idle_flush_fires_without_new_input(spark):
    import time

    import pandas as pd

    from eventlens.streaming import timers

    work = tempfile.mkdtemp(prefix="idle-")
    watched = os.path.join(work, "watched")
    os.makedirs(watched)
    now_ms = int(time.time() * 1000)
    # Made-up orders stamped just now, so their windows are still open when they arrive.
    orders = pd.DataFrame({"user_id": ["a", "a", "b"], "event_ms": [now_ms, now_ms + 1, now_ms], "amount": [1.0, 2.0, 5.0]})
    orders.to_parquet(os.path.join(watched, "orders.parquet"), index=False)
    stream = spark.readStream.schema("user_id string, event_ms bigint, amount double").parquet(watched)
    out = os.path.join(work, "out")
    query = timers.start_to_parquet(timers.idle_flush(stream, size_seconds=2, timeout_seconds=2), out,
                                    os.path.join(work, "ckpt"), processing_time="500 milliseconds")
    try:
        deadline = time.time() + 60
        rows = []
        while time.time() < deadline:
            time.sleep(1)
            if os.path.isdir(out):
                rows = spark.read.schema(timers.FLUSH_SCHEMA).parquet(out).collect()
                if sum(r.order_count for r in rows) == 3:
                    break
    finally:
        query.stop()
    totals = {}
    for r in rows:
        totals[r.user_id] = totals.get(r.user_id, 0.0) + r.total_amount
    assert totals == {"a": 3.0, "b": 5.0}


def test_open_minutes_grow_and_repeated_batches_change_nothing(spark):
    use_utc(spark)
    out, minute = tempfile.mkdtemp(prefix="open-"), 1772409600

    def peaks():
        log_peak.start_log_peaks(spark, out, os.path.join(out, "state"), available_now=True).awaitTermination(300)
        return sorted(r.total_count for r in log_peak.peaks_so_far(spark, out).collect())

    first = log_lines(spark, [(1, 1, f"a,{minute + 5},svc,ip,m,0"), (2, 2, f"b,{minute + 6},svc,ip,m,0")])
    log_peak.process_log_batch(first, 0, out)
    assert peaks() == [2]
    log_peak.process_log_batch(first, 0, out)
    log_peak.process_log_batch(log_lines(spark, [(3, 3, f"c,{minute + 7},svc,ip,m,0")]), 1, out)
    assert peaks() == [3]
    log_peak.process_log_batch(log_lines(spark, [(4, 4, f"d,{minute + 90},svc,ip,m,0"), (5, 5, f"e,{minute + 8},svc,ip,m,0")]), 2, out)
    assert peaks() == [1, 3]
    assert [r.line_id for r in batches.read_appended(spark, os.path.join(out, "late")).collect()] == [5]

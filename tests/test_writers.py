"""Writers that split one input into several outputs: every row lands where it belongs, once."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa

from eventlens.plans import catalog, logs, shop, text, transactions, windows
from eventlens.session import last_key_wins, use_utc
from eventlens.sources.tables import read_table
from tests.compare import spark_rows
from tests.rows import shop_lines, txn_json


def _out(*parts):
    return os.path.join(tempfile.mkdtemp(prefix="writers-"), *parts)


def test_ingest_writers_split_every_row_once(spark, mid_dir):
    use_utc(spark)
    last_key_wins(spark)
    raw_logs = read_table(spark, mid_dir, "log_lines")
    rows, bad = _out("rows"), _out("bad")
    logs.write_log_ingest(raw_logs, rows, bad)
    assert spark.read.parquet(rows).count() + spark.read.parquet(bad).count() == raw_logs.count()

    raw_txn = read_table(spark, mid_dir, "txn_json")
    rows, bad = _out("rows"), _out("bad")
    transactions.write_txn_ingest(raw_txn, rows, bad)
    kept = transactions.parse_txn_json(raw_txn).count()
    assert spark.read.parquet(rows).count() + spark.read.parquet(bad).count() == kept

    raw_shop = read_table(spark, mid_dir, "shop_lines")
    o, b, q = _out("o"), _out("b"), _out("q")
    shop.write_shop_events(raw_shop, o, b, q)
    assert sum(spark.read.parquet(p).count() for p in (o, b, q)) == raw_shop.count()

    fields, rejects = _out("f"), _out("r")
    transactions.write_json_ingest(raw_txn, fields, rejects)
    assert spark.read.parquet(fields).count() + spark.read.parquet(rejects).count() == raw_txn.count()


def test_route_writers(spark, mid_dir):
    use_utc(spark)
    last_key_wins(spark)
    events = shop.shop_line_ingest(read_table(spark, mid_dir, "shop_lines"))
    main, invalid = _out("main"), _out("invalid")
    shop.write_product_routes(events, main, invalid)
    assert spark.read.parquet(main).count() + spark.read.parquet(invalid).count() == shop.orders(events).count()

    txns = transactions.txn_ingest(read_table(spark, mid_dir, "txn_json"))
    even, odd = _out("even"), _out("odd")
    transactions.write_cent_routes(txns, even, odd)
    assert spark.read.parquet(even).count() + spark.read.parquet(odd).count() == \
        transactions.split_by_cents(txns).count()

    shards, no_time = _out("shards"), _out("no_time")
    transactions.write_weekday_shards(txns, shards, no_time)
    transactions.write_weekday_shards(txns, shards, no_time)
    written = spark.read.parquet(shards)
    assert written.count() + spark.read.parquet(no_time).count() == txns.count()
    assert {r.shard_table for r in written.select("shard_table").distinct().collect()} <= {
        f"transaction_{d}" for d in range(1, 8)}

    summary, frequent = _out("s"), _out("f")
    transactions.write_summary_and_frequent(transactions.txn_window_summary(txns), summary, frequent)
    assert spark.read.parquet(frequent).count() == spark.read.parquet(summary).filter("total_count >= 2").count()


def test_catalogue_writers(spark, mid_dir):
    use_utc(spark)
    requests = read_table(spark, mid_dir, "order_requests")
    product = read_table(spark, mid_dir, "product")
    lines, totals, bad = _out("lines"), _out("totals"), _out("bad")
    catalog.write_allocation(requests, product, lines, totals, bad)
    assert spark.read.parquet(totals).count() + spark.read.parquet(bad).count() == requests.count()

    changes = read_table(spark, mid_dir, "product_changes")
    snap, rejected = _out("snap"), _out("rejected")
    catalog.write_snapshot(product, changes, snap, rejected)
    first = sorted(map(tuple, spark.read.parquet(snap).collect()), key=repr)
    catalog.write_snapshot(product, changes, snap, rejected)
    assert sorted(map(tuple, spark.read.parquet(snap).collect()), key=repr) == first

    counts = _out("counts")
    text.write_word_count(read_table(spark, mid_dir, "text_lines"), counts)
    assert spark.read.parquet(counts).count() == text.word_count(read_table(spark, mid_dir, "text_lines")).count()


def test_transactions_without_a_time_are_quarantined(spark):
    use_utc(spark)
    last_key_wins(spark)
    dated = '{"id":1,"userId":7,"amount":"2.50","balance":"1","occurredTime":"2026-03-02 00:00:01.000"}'
    txns = transactions.txn_ingest(txn_json(spark, [(1, 1, dated), (2, 2, '{"id":2,"userId":7,"amount":"3","balance":"1"}')]))
    points, ids, bad = _out("points"), _out("ids"), _out("bad")
    transactions.write_timeseries(txns, points, bad)
    assert [r.value for r in spark.read.text(points).collect()] == ['transaction_log,userId=7 amount="2.50" 1772409601000']
    assert [(r.ingest_id, r.reason) for r in spark.read.parquet(bad).collect()] == [(2, "no_time")]
    transactions.write_sequence_ids(txns, ids, bad)
    assert [tuple(r) for r in spark.read.parquet(ids).collect()] == [(1, "202603020000010001")]
    assert [(r.ingest_id, r.reason) for r in spark.read.parquet(bad).collect()] == [(2, "no_time")]


def test_every_revision_of_a_window_is_written(spark, mid_dir):
    use_utc(spark)
    start = 1772409600
    # Orders made up for the test, by second of their event, in order of arrival.
    lines = [(k, k, "order", f"u,p,{s}.0,{(start + s) * 1000}") for k, s in enumerate([1, 12, 2, 13, 3, 15, 4])]
    final, revisions = _out("final"), _out("revisions")
    windows.write_allowed_lateness(shop.shop_line_ingest(shop_lines(spark, lines)), final, revisions)
    got = sorted((int(r.window_start.timestamp()) % 60, r.revision, r.amounts, r.total_amount) for r in spark.read.parquet(revisions).collect())
    assert got == [(0, 0, [1.0, 2.0], 3.0), (0, 1, [1.0, 2.0, 3.0], 6.0), (10, 0, [12.0, 13.0, 15.0], 40.0)]

    events = shop.shop_line_ingest(read_table(spark, mid_dir, "shop_lines"))
    windows.write_allowed_lateness(events, final, revisions)
    whole, steps = spark.read.parquet(final), spark.read.parquet(revisions)
    assert spark_rows(whole) == spark_rows(windows.window_allowed_lateness(events))
    last = steps.join(whole.withColumnRenamed("late_count", "revision").select("user_id", "window_start", "revision"),
                      ["user_id", "window_start", "revision"])
    columns = [c for c in whole.columns if c != "late_count"]
    assert spark_rows(last.select(columns)) == spark_rows(whole.select(columns))
    assert steps.filter("revision > 0").count() == whole.agg({"late_count": "sum"}).first()[0] > 0


def test_maps_of_long_product_names_leave_in_small_batches(spark):
    # Orders made up for the test: every one adds a product with a long name to the user's map.
    names = [f"{k:03d}" + "x" * 1000 for k in range(300)]
    columns = {"user_id": ["u"] * 301, "_chunk": [1] * 301, "seq": [None, *range(300)], "product_name": [names[0], *names],
               "carried": [5] + [None] * 300}
    batches = list(shop.fold_counts([pa.record_batch(columns)], most_bytes=1_000_000))
    assert max(b.nbytes for b in batches) < 1_500_000 and sum(b.nbytes for b in batches) > 40_000_000
    maps = [dict(m) for b in batches for m in b.column(2).to_pylist()]
    assert maps == [{name: 6 if name == names[0] else 1 for name in names[:k + 1]} for k in range(300)]

    lines = [(k, 70 * k, "order", f"u,{name},1.0,{1772409600000 + k}") for k, name in enumerate([*names[:5], *names[:3]])]
    counts = shop.running_histogram(shop.shop_line_ingest(shop_lines(use_utc(spark), lines)))
    assert {r.seq: sum(r.product_counts.values()) for r in counts.collect()} == {k: k + 1 for k in range(8)}

"""Small hand-built cases, odd rows included, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.plans import catalog, logs, shop, transactions, windows
from eventlens.session import last_key_wins, use_utc
from tests.rows import at, log_lines, shop_lines, txn_json

EPOCH = 1772409600  # 2026-03-02T00:00:00Z, a minute boundary


# Orders and browses in arrival order; time is the 4th field in epoch ms.
ORDERS = [("ana", "lamp", 1200, 2), ("ben", "desk", 4000, 3), ("ana", "desk", 4000, 6), ("ben", "lamp", 3700, 8),
          ("cleo", "sofa", 9000, 9), ("ana", "lamp", 1300, 10), ("ana", "sofa", 9000, 12)]
BROWSES = [("ana", "lamp", 1200, 1), ("ana", "desk", 4000, 5), ("ben", "desk", 4000, 2), ("ben", "sofa", 9000, 7),
           ("cleo", "sofa", 9000, 30)]


def _events(spark):
    use_utc(spark)
    rows = []
    seq = 0
    for u, p, a, t in ORDERS:
        rows.append((seq, seq, "order", f"{u},{p},{a},{EPOCH * 1000 + t * 1000}"))
        seq += 1
    for u, p, a, t in BROWSES:
        rows.append((seq, seq, "browse", f"{u},{p},{a},{EPOCH * 1000 + t * 1000}"))
        seq += 1
    return shop.shop_line_ingest(shop_lines(spark, rows))


def test_running_totals_and_alerts(spark):
    ev = _events(spark)
    last = {r.user_id: r.running_total for r in shop.running_sum(ev).orderBy("seq").collect()}
    assert last == {"ana": 15500.0, "ben": 7700.0, "cleo": 9000.0}
    reduced = {r.user_id: r.product_name for r in shop.running_reduce(ev).collect()}
    assert reduced["ben"] == "desk"
    alerts = shop.amount_jump_alert(ev).collect()
    assert len(alerts) == 6  # all but the second order of ben
    tops = {r.user_id: r.top_amounts for r in shop.running_top_n(ev).orderBy("seq").collect()}
    assert tops["ana"] == [9000.0, 4000.0, 1300.0]


def test_count_window_sliding(spark):
    rows = shop.window_count_sliding(_events(spark)).collect()
    sizes = sorted((r.user_id, r.window_size) for r in rows)
    assert sizes == [("ana", 2), ("ana", 4), ("ben", 2)]


def test_peak_drilldown_counts_child_at_parent_peak(spark):
    use_utc(spark)
    spec = [("x", 0), ("x", 1), ("y", 1), ("y", 1), ("x", 2), ("x", 2), ("w", 3)]
    minute = EPOCH + 60  # an odd minute
    raw = log_lines(spark, [(i, i, f"r{i},{minute + s},svc,ip,{m},0") for i, (m, s) in enumerate(spec)] +
                    [(99, 99, "a,1,c,d,e,")])  # five fields once the trailing empty one is dropped
    rows = logs.log_ingest(raw)
    assert rows.count() == 7
    peak = logs.log_peak_rate(rows).collect()[0]
    assert (peak.total_count, peak.max_qps) == (7, 3)
    assert peak.peak_second == dt.datetime.fromtimestamp(minute + 1, dt.timezone.utc).replace(tzinfo=None)
    drill = {r.method: (r.child_count, r.count_at_peak) for r in logs.log_peak_drilldown(rows).collect()}
    assert drill == {"x": (4, 1), "y": (2, 2), "w": (1, None)}


def test_window_summary_absent_side_is_null(spark):
    use_utc(spark)
    last_key_wins(spark)

    def msg(i, sec, amount, balance):
        return (f'{{"id":"{i}","userId":"7","amount":"{amount}","type":"t","balance":"{balance}",'
                f'"occurredLocation":"L","occurredTimeStamp":"{(EPOCH + sec) * 1000}"}}')

    raw = txn_json(spark, [(1, 1, msg(1, 1, -5, 95)), (2, 2, msg(2, 9, 0, 95)), (3, 3, msg(3, 9, -10, 85)),
                           (4, 4, "{cut off"), (5, 5, '{"userId":"7"}')])
    row = transactions.txn_window_summary(transactions.txn_ingest(raw)).collect()[0]
    assert row.income_amount is None and row.income_count is None
    assert float(row.expense_amount) == -15.0 and row.expense_count == 3
    assert float(row.balance) == 95.0  # the first arrival wins the time tie


def test_allowed_lateness_statuses(spark):
    use_utc(spark)
    arrivals = [1, 12, 2, 13, 3, 15, 4]
    raw = shop_lines(spark, [(i, i, "order", f"u,p,1,{(EPOCH + t) * 1000}") for i, t in enumerate(arrivals)])
    status = {r.seq: r.status for r in windows.window_late_rows(shop.shop_line_ingest(raw)).collect()}
    assert status[2] == "on_time" and status[4] == "late" and status[6] == "dropped"
    first = [r for r in windows.window_allowed_lateness(shop.shop_line_ingest(raw)).collect()
             if r.window_start == dt.datetime(2026, 3, 2)][0]
    assert len(first.amounts) == 3 and first.late_count == 1


def test_ttl_state_refreshed_by_reads(spark):
    use_utc(spark)
    raw = shop_lines(spark, [(i, t, "order", f"u,p,{a},{EPOCH * 1000}")
                             for i, (t, a) in enumerate([(0, 2000), (4, 10), (8, 10), (14, 10)])])
    got = [r.last_large_amount for r in shop.last_large_amount_ttl(shop.shop_line_ingest(raw)).orderBy("seq").collect()]
    assert got == [None, 2000.0, 2000.0, None]


def test_sessions_merge_at_exact_gap(spark):
    use_utc(spark)
    raw = shop_lines(spark, [(i, i, "order", f"u,p,1,{(EPOCH + t) * 1000}") for i, t in enumerate([0, 5, 11])])
    sizes = sorted(r.order_count for r in windows.window_session(shop.shop_line_ingest(raw)).collect())
    assert sizes == [1, 2]


def test_subtract_keeps_repeats(spark):
    use_utc(spark)
    raw = shop_lines(spark, [(0, 0, "order", "a,p,1,1"), (1, 1, "order", "a,p,1,1"), (2, 2, "order", "b,p,1,1"),
                             (3, 3, "browse", "b,p,1,1"), (4, 4, "order", ",p,1,1")])
    kept = sorted(r.seq for r in shop.subtract_browsed(shop.shop_line_ingest(raw)).collect())
    assert kept == [0, 1, 4]


def test_top2_ties_fill_both_ranks(spark):
    use_utc(spark)
    raw = shop_lines(spark, [(i, i, "order", f"{u},p,{a},1") for i, (u, a) in
                             enumerate([("a", 9), ("a", 9), ("a", 1), ("b", 0), ("b", -2)])])
    got = sorted((r.user_id, r.rank, r.amount) for r in shop.table_aggregate_top2(shop.shop_line_ingest(raw)).collect())
    assert got == [("a", 1, 9.0), ("a", 2, 9.0)]


def test_weekday_shard_of_a_sunday(spark):
    use_utc(spark)
    df = spark.createDataFrame([(1, 1, 1, None, "t", None, "L", dt.datetime(2024, 8, 4, 12))],
                               "ingest_id bigint, id bigint, user_id bigint, amount decimal(18,2), type string, "
                               "balance decimal(18,2), occurred_location string, occurred_time timestamp")
    assert transactions.txn_weekday_shard_rows(df).first().shard == 7
    assert transactions.txn_weekday_shard_rows(df, base=0).first().shard == 6


def test_allocation_gives_the_rest_to_the_last_product(spark):
    use_utc(spark)
    product = spark.createDataFrame([(1, 10, "a", None, 10.0, 5), (2, 11, "b", None, 20.0, 5)],
                                    "id bigint, product_id bigint, name string, description string, "
                                    "price double, category_id bigint").withColumn("price", F.col("price").cast(
                                        "decimal(10,2)"))
    requests = spark.createDataFrame([(1, 7, 1, [(5, 5)]), (2, 7, 1, [(5, 1), (999, 1)])],
                                     "request_id bigint, user_id bigint, status int, "
                                     "items array<struct<category_id:bigint,quantity:int>>")
    lines, quarantined = catalog.allocate(requests, product)
    assert sorted((r.product_id, r.quantity) for r in lines.collect()) == [(10, 1), (11, 4)]
    assert [r.request_id for r in quarantined.collect()] == [2]
    total = catalog.order_totals(requests, lines, quarantined).collect()
    assert [(r.request_id, float(r.total_price)) for r in total] == [(1, 90.0)]


WORD_FILE = ["blue fox", "fox naps", "old hen and fox", "wet hen"]
# Expected bucket files of the word count over WORD_FILE: 'word<TAB>count', sorted by word.
GOLDEN_BUCKETS = {0: ["and\t1", "blue\t1", "fox\t3", "hen\t2"], 1: ["naps\t1", "old\t1"], 2: ["wet\t1"]}


def test_bucketed_word_count_files(spark, scratch_dir):
    import glob
    import os

    from eventlens.plans import text
    from eventlens.sources.text import read_numbered_lines

    source = os.path.join(scratch_dir, "notes-src")
    os.makedirs(source, exist_ok=True)
    with open(os.path.join(source, "word.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(WORD_FILE) + "\n")
    lines = read_numbered_lines(spark, source).withColumn("file_name", F.lit("notes/word.txt"))
    assert [r.line for r in lines.orderBy("line_no").collect()] == WORD_FILE
    out = os.path.join(scratch_dir, "buckets")
    text.write_word_count_buckets(lines, out)
    for bucket, expected in GOLDEN_BUCKETS.items():
        got = []
        for part in sorted(glob.glob(os.path.join(out, f"bucket={bucket}", "part-*"))):
            with open(part, encoding="utf-8") as fh:
                got.extend(fh.read().splitlines())
        assert got == expected
    assert {r.word: r.bucket for r in text.word_count_bucketed(lines).collect()}["wet"] == 2


def test_user_buckets_keep_users_together(spark, scratch_dir):
    import os

    from eventlens.plans import transactions

    txns = spark.createDataFrame([(i, k) for i, k in enumerate([1, 2, 3, 4, -3])], "ingest_id bigint, user_id bigint")
    out = os.path.join(scratch_dir, "user-buckets")
    transactions.write_user_buckets(txns, out, buckets=2)
    back = {r.bucket: sorted(x.user_id for x in spark.read.parquet(out).filter(F.col("bucket") == r.bucket).collect())
            for r in spark.read.parquet(out).select("bucket").distinct().collect()}
    assert back == {0: [2, 4], 1: [-3, 1, 3]}


def test_json_numbers_and_trailing_text(spark):
    last_key_wins(spark)
    payloads = ['{"a":12345678.90,"b":{"c":1.50},"d":"n: 2.50","e":-1e3}', '{"a":"1"} junk', '{"a":1},{"b":2}', '{"a":1}}',
                '{"a":1}] {}', "{a:'x',b:null}", '{"a":1,"a":2}', '[{"a":1}]', "5", "", None, '{"a":01.5}', "{}"]
    raw = txn_json(spark, [(i, i, p) for i, p in enumerate(payloads)])
    got = {r.ingest_id: r.entries for r in transactions.json_ingest(raw).select(
        "ingest_id", F.map_entries("fields").alias("entries")).collect()}
    assert {i: [tuple(e) for e in entries] for i, entries in got.items()} == {
        0: [("a", "12345678.90"), ("b", '{"c":1.50}'), ("d", "n: 2.50"), ("e", "-1e3")],
        5: [("a", "x"), ("b", None)], 6: [("a", "2")], 12: []}
    bare = txn_json(spark, [(1, 1, '{"id":1,"userId":7,"amount":12345678.90,"balance":0.10}')])
    row = transactions.txn_ingest(bare).collect()[0]
    assert (str(row.amount), str(row.balance)) == ("12345678.90", "0.10")

"""Jobs without an exact SQL statement: error bounds, brute-force folds, round trips and reruns."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb

from eventlens import jobs
from eventlens.plans import catalog, shop, text, transactions
from eventlens.session import last_key_wins, use_utc
from eventlens.sinks.files import read_lines, write_lines
from eventlens.sources.tables import read_table, table_path
from tests.compare import spark_rows
from tests.rows import txn_json


def test_distinct_requests_within_error(spark, mid_dir):
    got = {(r.hour_start, r.service): (r.requests, r.distinct_requests)
           for r in jobs.log_distinct_requests_approx(spark, mid_dir).collect()}
    rows = jobs.log_ingest(spark, mid_dir).selectExpr("date_trunc('hour', ts) AS h", "service", "request_id")
    exact = {(r.h, r.service): r.n for r in rows.groupBy("h", "service").agg({"request_id": "count"})
             .withColumnRenamed("count(request_id)", "n").collect()}
    distinct = {(r.h, r.service): r.d for r in rows.distinct().groupBy("h", "service").count()
                .withColumnRenamed("count", "d").collect()}
    assert got.keys() == exact.keys()
    for key, (requests, estimate) in got.items():
        assert requests == exact[key]
        true = distinct[key]
        bound = 0.05 if true >= 1000 else 0.10
        assert abs(estimate - true) <= bound * true + 1e-9


def test_quantiles_within_rank_error(spark, mid_dir):
    txns = jobs.txn_ingest(spark, mid_dir)
    amounts = {}
    for r in txns.select("type", "amount").collect():
        amounts.setdefault(r.type, []).append(r.amount)
    for r in jobs.txn_amount_quantiles_approx(spark, mid_dir).collect():
        values = sorted(amounts[r.type])
        n = len(values)
        assert r.n == n and r.min_amount == values[0] and r.max_amount == values[-1]
        for q, est in [(0.5, r.p50), (0.95, r.p95)]:
            below = sum(1 for v in values if v < est)
            at_most = sum(1 for v in values if v <= est)
            assert below - 0.01 * n - 1 <= q * n <= at_most + 0.01 * n + 1


def test_heavy_hitters_bounds(spark, mid_dir):
    counts = {r.word: r["count"] for r in jobs.word_count(spark, mid_dir).collect()}
    total = sum(counts.values())
    got = {r.word: r.est_count for r in jobs.word_heavy_hitters_approx(spark, mid_dir).collect()}
    for word, c in counts.items():
        if c >= 0.01 * total:
            assert word in got
    for word, est in got.items():
        assert counts[word] >= 0.009 * total
        assert abs(est - counts[word]) <= 0.0005 * total


def test_heavy_hitters_bounded_summary_on_many_tasks(spark, mid_dir):
    lines = read_table(spark, mid_dir, "text_lines").repartition(7)
    got = {r.word: r.est_count for r in text.word_heavy_hitters(lines, support=0.002, error=0.001).collect()}
    counts = {r.word: r["count"] for r in text.word_count(lines).collect()}
    total = sum(counts.values())
    assert all(c < 0.002 * total or w in got for w, c in counts.items())
    assert all(counts[w] - 0.001 * total <= e <= counts[w] for w, e in got.items())


def test_sample_is_repeatable_and_sized(spark, mid_dir):
    a = {r.ingest_id for r in jobs.sample_rows(spark, mid_dir).collect()}
    b = {r.ingest_id for r in jobs.sample_rows(spark, mid_dir).collect()}
    n = jobs.txn_ingest(spark, mid_dir).count()
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_running_values_do_not_depend_on_chunk_width(spark, mid_dir):
    events = jobs.shop_line_ingest(spark, mid_dir).repartition(5)
    for fn in [shop.running_sum, shop.running_max_by, shop.last_large_amount_ttl, shop.running_top_n,
               shop.window_count_sliding]:
        base = spark_rows(fn(events, chunk_seconds=60))
        assert spark_rows(fn(events, chunk_seconds=1)) == base
        assert spark_rows(fn(events, chunk_seconds=86_400)) == base


def _apply_by_hand(products, changes, first_new_id):
    """Apply the change feed row by row, in change_id order."""
    rows = [dict(r) for r in products]
    for c in sorted(changes, key=lambda c: c["change_id"]):
        op, pid = c["op"], c["product_id"]
        if op in ("insert", "insert_defaults", "update") and (c["name"] is None or c["category_id"] is None):
            continue
        if op in ("insert", "insert_defaults"):
            d = op == "insert_defaults"
            rows.append({"id": first_new_id + c["change_id"], "product_id": pid, "name": c["name"],
                         "description": ("" if c["description"] is None else c["description"]) if d
                         else c["description"],
                         "price": (0 if c["price"] is None else c["price"]) if d else c["price"],
                         "category_id": c["category_id"], "updated": c["changed_at"]})
        elif op == "delete":
            rows = [r for r in rows if r["product_id"] != pid]
        elif op in ("update", "update_nonnull"):
            for r in rows:
                if r["product_id"] == pid:
                    for f in ["name", "description", "price", "category_id"]:
                        if op == "update" or c[f] is not None:
                            r[f] = c[f]
                    r["updated"] = c["changed_at"]
    return rows


def test_apply_changes_matches_a_row_by_row_fold(spark, mid_dir):
    use_utc(spark)
    for folder in [mid_dir, os.path.join(os.path.dirname(mid_dir), "odd")]:
        if not os.path.isdir(folder):
            continue
        product = read_table(spark, folder, "product")
        changes = read_table(spark, folder, "product_changes")
        first = catalog.next_free_id(product)
        got = catalog.apply_changes(product, changes, first)
        cols = got.columns
        by_hand = _apply_by_hand([r.asDict() for r in product.select(*cols).collect()],
                                 [r.asDict() for r in changes.collect()], first)
        expected = Counter(tuple(r[c] for c in cols) for r in by_hand)
        assert Counter(tuple(r) for r in got.collect()) == expected


def test_json_export_round_trips(spark, mid_dir):
    use_utc(spark)
    last_key_wins(spark)
    txns = jobs.txn_ingest(spark, mid_dir)
    exported = transactions.txn_json_lines(txns)
    back = transactions.txn_ingest(exported.selectExpr("ingest_id", "current_timestamp() AS received_at",
                                                       "json AS payload"))
    cols = [c for c in txns.columns if c != "received_at"]
    assert spark_rows(back.select(*cols)) == spark_rows(txns.select(*cols))


def test_json_fields_are_lenient(spark):
    last_key_wins(spark)
    # Made-up payloads covering the accepted and rejected shapes.
    raw = txn_json(spark, [(1, 0, "{'a': 'x', b: 2, \"c\": {\"d\": 1}, \"e\": null, \"a\": \"y\"}"),
                           (2, 0, "[1, 2]"), (3, 0, ""), (4, 0, '{"cut": ')])
    rows = {r.ingest_id: r.fields for r in transactions.json_ingest(raw).collect()}
    assert rows == {1: {"a": "y", "b": "2", "c": '{"d":1}', "e": None}}


def test_text_sink_rerun_leaves_one_copy(spark, mid_dir):
    lines = shop.order_lines(jobs.shop_line_ingest(spark, mid_dir))
    target = os.path.join(tempfile.mkdtemp(prefix="lines-"), "orders")
    write_lines(lines, target)
    write_lines(lines, target)
    assert read_lines(spark, target).count() == lines.count()


def test_backfill_touches_only_its_days(spark, mid_dir):
    txns = jobs.txn_ingest(spark, mid_dir)
    table = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "txn")
    transactions.backfill_date_range(txns, table, "20260302", "20260308")
    before = {r.dt: r["count"] for r in spark.read.parquet(table).groupBy("dt").count().collect()}
    report = transactions.backfill_date_range(txns.limit(0), table, "20260303", "20260306").collect()
    after = {r.dt: r["count"] for r in spark.read.parquet(table).groupBy("dt").count().collect()}
    emptied = ["20260303", "20260304", "20260305", "20260306"]
    assert after == {d: n for d, n in before.items() if str(d) not in emptied}
    assert {r.dt: r.rows_loaded for r in report} == dict.fromkeys(emptied, 0)
    again = transactions.backfill_date_range(txns, table, "20260303", "20260306")
    assert {r.dt: r.rows_loaded for r in again.collect()} == {
        r.dt: r.rows_loaded for r in transactions.date_range_report(txns, "20260303", "20260306").collect()}


def test_string_hash_examples(spark):
    from eventlens.functions.hashing import string_hash32
    from eventlens.functions.udfs import register_string_hash
    register_string_hash(spark)
    df = spark.createDataFrame([("u1",), ("2L",), ("3L",), ("",), ("héllo😀",)], "s string")
    got = [tuple(r) for r in df.selectExpr("string_hash32(s)").collect()]
    native = [tuple(r) for r in df.select(string_hash32("s")).collect()]
    assert got == native
    assert [g[0] for g in got[:4]] == [3676, 1626, 1657, 0]
    # Reference values computed with the same polynomial over UTF-16 code units.
    units = "héllo😀".encode("utf-16-be")
    h = 0
    for i in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[i:i + 2], "big")) % (1 << 32)
    assert got[4][0] == (h - (1 << 32) if h >= (1 << 31) else h)


def test_duckdb_sees_the_same_tables(mid_dir):
    con = duckdb.connect()
    n = con.sql(f"SELECT count(*) FROM read_parquet('{table_path(mid_dir, 'shop_lines')}')").fetchall()[0][0]
    assert n > 0


def test_positions_without_a_checkpoint_folder(mid_dir):
    """A session of its own, since a checkpoint folder cannot be unset."""
    import subprocess
    import sys

    code = """
import tempfile
from pyspark.sql import SparkSession, functions as F
from eventlens.operators.positions import global_positions
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", tempfile.mkdtemp()).getOrCreate())
rows = spark.range(0, 300000, 1, 7).select(F.xxhash64("id").alias("h"), "id")
out = global_positions(rows, [F.col("h"), F.col("id")])
assert out.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first() == (
    300000, 300000, 1, 300000)
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root, env=os.environ | {"PYTHONPATH": root})

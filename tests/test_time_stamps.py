"""Transaction jobs get past time stamps that no calendar has, and amounts written in unusual ways."""

from __future__ import annotations

import datetime as dt
import tempfile

from eventlens.plans import transactions
from eventlens.session import last_key_wins, use_utc
from eventlens.streaming import txn_summary

STAMPS = [9 * 10**18, 2**63 - 1, -2**63, 1_772_409_600_000]


def _messages(spark, amounts, stamps):
    """Messages made up for the test, one per amount and time stamp."""
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(k, at + dt.timedelta(seconds=k), f'{{"id":"{k}","userId":"1","amount":{a},"balance":5.50,"occurredTimeStamp":"{s}"}}')
            for k, (a, s) in enumerate(zip(amounts, stamps))]
    return spark.createDataFrame(rows, "ingest_id long, received_at timestamp, payload string")


def test_impossible_time_stamps_fail_no_job(spark):
    last_key_wins(use_utc(spark))
    raw = _messages(spark, ["1.50"] * 4, STAMPS)
    txns = transactions.txn_ingest(raw)
    assert txns.count() == 4
    assert [row.total_count for row in transactions.txn_summary_stream_result(txns).collect()] == [1]
    assert [row.txn_count for row in transactions.txn_daily_user_balance(transactions.txn_dedup(txns)).collect()] == [1]
    for job in (transactions.txn_window_summary, transactions.txn_timeseries_points, transactions.txn_balance_breaks):
        job(txns).collect()
    out = tempfile.mkdtemp(prefix="stamps-")
    txn_summary.process_txn_batch(raw, 0, out)
    txn_summary.start_summaries(spark, out, f"{out}/state", available_now=True).awaitTermination(300)
    assert [row.total_count for row in txn_summary.final_summary(spark, out).collect()] == [1]


def test_bare_amounts_keep_their_value(spark):
    last_key_wins(use_utc(spark))
    amounts = ["12345678.90", "0.0010", "1.50", "-0.05", "99999999999.99", "7"]
    raw = _messages(spark, amounts, [STAMPS[3]] * len(amounts))
    got = {row.ingest_id: row.amount for row in transactions.txn_ingest(raw).collect()}
    assert [str(got[k]) for k in range(len(amounts))] == ["12345678.90", "0.00", "1.50", "-0.05", "99999999999.99", "7.00"]
    assert [row.fields["amount"] for row in transactions.json_ingest(raw).orderBy("ingest_id").collect()] == amounts

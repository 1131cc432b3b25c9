"""Small raw tables built inside tests."""

from __future__ import annotations

import datetime as dt

from eventlens.schemas import LOG_LINES, SHOP_LINES, TXN_JSON

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def shop_lines(spark, rows):
    """rows: (seq, received seconds, stream, line)."""
    return spark.createDataFrame([(s, at(r), st, line) for s, r, st, line in rows], SHOP_LINES)


def log_lines(spark, rows):
    """rows: (line_id, received seconds, line)."""
    return spark.createDataFrame([(i, at(r), line) for i, r, line in rows], LOG_LINES)


def txn_json(spark, rows):
    """rows: (ingest_id, received seconds, payload)."""
    return spark.createDataFrame([(i, at(r), p) for i, r, p in rows], TXN_JSON)

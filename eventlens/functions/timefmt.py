"""Time helpers: strict parsing of date-time texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_line_end(col: Column) -> Column:
    """Remove trailing spaces, CR and LF."""
    return F.regexp_replace(col, r"[ \r\n]+$", "")


# Accepted shapes of profile times: with seconds, or without them (seconds 0).
_WITH_SECONDS = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_WITHOUT_SECONDS = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def parse_minute_or_second_time(col: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd HH:mm' in the session zone; NULL when unreadable."""
    return (
        F.when(col.rlike(_WITH_SECONDS), F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(col.rlike(_WITHOUT_SECONDS), F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm")))
    )


# 'yyyy-MM-dd HH:mm:ss.SSS' with exactly three fraction digits.
_WITH_MILLIS = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def parse_millis_time(col: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss.SSS' in the session zone; NULL when the text has another shape."""
    return F.when(col.rlike(_WITH_MILLIS), F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss.SSS")))

"""Account-transaction jobs: parse JSON messages, minute summaries, shards, exports and reports.

A message is a JSON object with camelCase keys whose values usually arrive
quoted. Parsing reads it into a string map inside the JVM, so quoted and
bare values look alike and unknown keys cost nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import compute_once
from eventlens.functions.numbers import decimal_or_null, epoch_millis_in_range, integer_or_null
from eventlens.functions.timefmt import parse_millis_time
from eventlens.operators.lateness import with_watermark
from eventlens.sinks.tables import write_routes, write_table
from eventlens.sinks.timeseries import write_points

TXN_COLUMNS = ["ingest_id", "received_at", "id", "user_id", "amount", "type", "balance",
               "occurred_location", "occurred_time", "occurred_time_stamp"]
QUARANTINE_COLUMNS = ["ingest_id", "received_at", "payload", "reason"]
MONEY = "decimal(18,2)"
SUM_MONEY = "decimal(28,2)"

JSON_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedFieldNames": "true",
                "allowUnquotedControlChars": "true"}

#: A private-use character around numbers whose text must survive parsing, and the key of the list's last item.
MARK, END = "\ue000", "\ue000end"
#: Strings, words, numbers and what lies between them; together they cover any text.
JSON_TOKEN = (r'''(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'|[A-Za-z_$][\w$]*+|'''
              r'''-?[0-9][0-9A-Za-z.+\-]*+|[^"'\w$\-]++|.''')
#: A JSON number with a fraction or an exponent; and a sign that a payload may hold one outside a string.
DECIMAL_TOKEN = r"\A-?(?:0|[1-9][0-9]*)(?=[.eE])(?:\.[0-9]+)?(?:[eE][+\-]?[0-9]+)?\z"
BARE_DECIMAL = r"[:,\[]\s*-?[0-9]+[.eE]"
#: The same for numbers that the parser would write with an exponent or with other digits, zeros at the end aside.
CHANGED_DECIMAL = r"[:,\[]\s*-?(?:[0-9]{8,}[.eE]|0\.00|[0-9]+\.[0-9]{7,}|[0-9]+(?:\.[0-9]+)?[eE])"


def _parse_object(json: Column) -> Column:
    """The fields of ``json`` as map<string,string> if it is one object and nothing else."""
    # The parser ignores what follows a complete value. Read as an item of a list with a known
    # last item, the payload is followed by exactly that item only if it is one value.
    items = F.from_json(F.concat(F.lit("["), json, F.lit(f',{{"{END}":""}}]')), "array<map<string,string>>", JSON_OPTIONS)
    whole = F.filter(F.array(items), lambda i: (F.size(i) == 2) & F.map_contains_key(i[1], END))
    # Parsing keeps repeated keys side by side; building the map anew applies the policy.
    return F.map_from_entries(F.map_entries(F.get(F.get(whole, F.lit(0)), F.lit(0))))


def _quote_decimals(payload: Column, where: str, mark: str = "") -> Column:
    """``payload`` with its bare decimals as strings, with ``mark`` at both ends, if it has the sign ``where`` of one."""
    quoted = F.transform(F.regexp_extract_all(payload, F.lit(JSON_TOKEN), F.lit(0)), lambda t: F.when(
        t.rlike(DECIMAL_TOKEN), F.concat(F.lit(f'"{mark}'), t, F.lit(f'{mark}"'))).otherwise(t))
    return F.when(payload.rlike(where), F.array_join(quoted, "")).otherwise(payload)


def payload_map(payload: Column) -> Column:
    """The top-level fields of a JSON object as map<string,string>; NULL if not an object.

    Strings lose their quotes; numbers, booleans and nested values keep their
    JSON text; JSON null becomes NULL. Needs ``mapKeyDedupPolicy=LAST_WIN``
    (see :func:`eventlens.session.last_key_wins`) when keys repeat.
    """
    # The parser would rewrite 1.50 as 1.5, so decimals go through it as marked strings.
    return F.transform_values(_parse_object(_quote_decimals(payload, BARE_DECIMAL, MARK)), lambda _, v: F.when(
        F.contains(v, F.lit(MARK)), F.regexp_replace(v, f'"?{MARK}([^{MARK}"]*){MARK}"?', "$1")).otherwise(v))


def payload_values(payload: Column) -> Column:
    """Like :func:`payload_map`, for readers of values only: a bare 1.50 may read 1.5, which saves most of the work."""
    return _parse_object(_quote_decimals(payload, CHANGED_DECIMAL))


def parse_txn_json(raw: DataFrame) -> DataFrame:
    """Parse messages; keep objects that have keys userId and amount; give each a reject reason or NULL."""
    m = F.col("_m")
    parsed = compute_once(raw.select("ingest_id", "received_at", "payload"), "_m", payload_values(F.col("payload")))
    kept = parsed.filter(m.isNotNull() & F.map_contains_key(m, "userId") & F.map_contains_key(m, "amount"))

    def field(name: str) -> Column:
        return m.getItem(name)

    def integer_field(name: str) -> Column:
        return F.when(field(name).isNull(), F.lit(0).cast("bigint")).otherwise(integer_or_null(field(name)))

    id_ = integer_field("id")
    user = integer_field("userId")
    stamp = integer_field("occurredTimeStamp")
    amount = decimal_or_null(field("amount"))
    balance = decimal_or_null(field("balance"))
    time_text = field("occurredTime")
    time = parse_millis_time(time_text)
    reason = (
        F.when(id_.isNull(), F.lit("bad_id"))
        .when(user.isNull(), F.lit("bad_user_id"))
        .when(stamp.isNull(), F.lit("bad_time_stamp"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .when(balance.isNull(), F.lit("bad_balance"))
        .when(time_text.isNotNull() & time.isNull(), F.lit("bad_time"))
    )
    return kept.select(
        "ingest_id", "received_at", "payload", reason.alias("reason"),
        id_.alias("id"), user.alias("user_id"),
        amount.alias("amount"),
        F.coalesce(field("type"), F.lit("")).alias("type"),
        balance.alias("balance"),
        F.coalesce(field("occurredLocation"), F.lit("")).alias("occurred_location"),
        time.alias("occurred_time"),
        stamp.alias("occurred_time_stamp"),
    )


def txn_ingest(raw: DataFrame) -> DataFrame:
    """Typed transactions: one row per well-formed kept message, re-sent ones included."""
    return parse_txn_json(raw).filter(F.col("reason").isNull()).select(*TXN_COLUMNS)


def txn_quarantine(raw: DataFrame) -> DataFrame:
    """Kept messages that fail conversion, with their raw payload and a reason."""
    return parse_txn_json(raw).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def write_txn_ingest(raw: DataFrame, rows_path: str, quarantine_path: str) -> None:
    """Parse once; write typed transactions and quarantined messages as two tables."""
    parsed = parse_txn_json(raw).withColumn(
        "_route", F.when(F.col("reason").isNull(), "rows").otherwise("quarantine"))
    write_routes(parsed, "_route", {"rows": (rows_path, TXN_COLUMNS),
                                    "quarantine": (quarantine_path, QUARANTINE_COLUMNS)})


def _arrival_rank() -> Column:
    """A struct that is larger for the earlier arrival, to break ties in favour of the first message."""
    return F.struct((-F.unix_micros("received_at")).alias("r"), (-F.col("ingest_id")).alias("i"))


SUMMARY_COLUMNS = ["user_id", "occurred_location", "window_start", "window_end", "income_amount",
                   "income_count", "expense_amount", "expense_count", "total_count", "latest_time_stamp",
                   "latest_occurred_time", "balance"]


def summary_aggregates() -> list[Column]:
    """Aggregates of one (user, location, minute) group; all combine map-side."""
    income = F.col("amount") > 0
    latest = F.max(F.struct(F.col("occurred_time_stamp").alias("t"), _arrival_rank().alias("a"),
                            F.col("balance").alias("b"), F.col("occurred_time").alias("o")))
    return [
        F.sum(F.when(income, F.col("amount"))).cast(SUM_MONEY).alias("income_amount"),
        F.count(F.when(income, F.lit(1))).alias("_ic"),
        F.sum(F.when(~income, F.col("amount"))).cast(SUM_MONEY).alias("expense_amount"),
        F.count(F.when(~income, F.lit(1))).alias("_ec"),
        F.count(F.lit(1)).alias("total_count"),
        latest.alias("_latest"),
    ]


def finish_summary(agg: DataFrame) -> DataFrame:
    """Shape aggregated groups into the summary columns; an absent side's count is NULL."""
    return agg.select(
        "user_id", "occurred_location",
        F.timestamp_millis("_w").alias("window_start"),
        F.timestamp_millis(F.col("_w") + 60_000).alias("window_end"),
        "income_amount",
        F.when(F.col("_ic") > 0, F.col("_ic")).alias("income_count"),
        "expense_amount",
        F.when(F.col("_ec") > 0, F.col("_ec")).alias("expense_count"),
        "total_count",
        F.col("_latest.t").alias("latest_time_stamp"),
        F.col("_latest.o").alias("latest_occurred_time"),
        F.col("_latest.b").cast(MONEY).alias("balance"),
    )


def minute_of_millis(ms: Column) -> Column:
    """Epoch-ms start of the one-minute window holding ``ms``."""
    return F.floor(ms / 60_000).cast("bigint") * 60_000


def txn_window_summary(txns: DataFrame) -> DataFrame:
    """Per user, location and one-minute event-time window: income, expenses, count and latest balance.

    A time stamp outside the years 1 to 9999 belongs to no window; its row is left out.
    """
    dated = txns.filter(epoch_millis_in_range(F.col("occurred_time_stamp")))
    agg = (dated.withColumn("_w", minute_of_millis(F.col("occurred_time_stamp")))
           .groupBy("user_id", "occurred_location", "_w").agg(*summary_aggregates()))
    return finish_summary(agg)


def txn_frequent_activity(summary: DataFrame, min_count: int = 2) -> DataFrame:
    """Summary rows with at least ``min_count`` transactions."""
    return summary.filter(F.col("total_count") >= min_count)


def write_summary_and_frequent(summary: DataFrame, summary_path: str, frequent_path: str) -> None:
    """Write the full summary and its frequent-activity subset as two outputs from one computation."""
    routed = summary.withColumn("_route", F.lit("summary"))
    kept = routed.persist()
    try:
        kept.select(*SUMMARY_COLUMNS).write.mode("overwrite").parquet(summary_path)
        txn_frequent_activity(kept.select(*SUMMARY_COLUMNS)).write.mode("overwrite").parquet(frequent_path)
    finally:
        kept.unpersist()


def event_millis() -> Column:
    """The time stamp of a transaction, or NULL where no calendar has such a time."""
    return F.when(epoch_millis_in_range(F.col("occurred_time_stamp")), F.col("occurred_time_stamp"))


def classify_late_messages(txns: DataFrame, grace_ms: int = 5000) -> DataFrame:
    """Transactions with the event-time watermark they met on arrival and ``dropped`` past the grace period.

    The watermark is the largest occurred_time_stamp among messages that
    arrived earlier (received_at, then ingest_id), without delay; a message
    is dropped when its minute's end minus 1 ms plus ``grace_ms`` is at or
    below it.
    """
    timed = txns.withColumn("_event", F.timestamp_millis(event_millis()))
    marked = with_watermark(timed, "_event", ["received_at", "ingest_id"], "received_at", 0, extra_ms=0)
    close_ms = minute_of_millis(event_millis()) + 60_000 - 1 + grace_ms
    dropped = F.coalesce(close_ms <= F.unix_millis("watermark"), F.lit(False))
    return marked.drop("_event").withColumn("dropped", dropped)


def txn_summary_stream_result(txns: DataFrame, grace_ms: int = 5000) -> DataFrame:
    """The final rows of the continuous summary job: the minute summary over messages not dropped late."""
    kept = classify_late_messages(txns, grace_ms).filter(~F.col("dropped")).drop("watermark", "dropped")
    return txn_window_summary(kept)


def json_fields(raw: DataFrame) -> DataFrame:
    """Each message that is one JSON object as a map of its top-level fields; ``reason`` NULL when accepted.

    Lenient reading: single-quoted strings, unquoted field names and raw
    control characters are accepted; for repeated keys the last wins.
    """
    m = payload_map(F.col("payload"))
    return raw.select("ingest_id", "payload", m.alias("fields")).withColumn(
        "reason", F.when(F.col("fields").isNull(), F.lit("not_an_object")))


def json_ingest(raw: DataFrame) -> DataFrame:
    """Accepted messages: ingest id and the map of top-level fields."""
    return json_fields(raw).filter(F.col("reason").isNull()).select("ingest_id", "fields")


def write_json_ingest(raw: DataFrame, fields_path: str, rejects_path: str) -> None:
    """Write accepted field maps and the rejected messages with their raw payload."""
    parsed = json_fields(raw).withColumn("_route", F.when(F.col("reason").isNull(), "ok").otherwise("reject"))
    write_routes(parsed, "_route", {"ok": (fields_path, ["ingest_id", "fields"]),
                                    "reject": (rejects_path, ["ingest_id", "payload", "reason"])})


def day_partition(txns: DataFrame) -> DataFrame:
    """Transactions with a time, tagged with their UTC day partition 'yyyyMMdd'."""
    return txns.filter(F.col("occurred_time").isNotNull()).withColumn(
        "dt", F.date_format("occurred_time", "yyyyMMdd"))


def _days(spark, start: str, end: str) -> DataFrame:
    """One row per day 'yyyyMMdd' from ``start`` to ``end``, both included."""
    return spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(start), "yyyyMMdd"), F.to_date(F.lit(end), "yyyyMMdd"))).alias("d")).select(
        F.date_format("d", "yyyyMMdd").alias("dt"))


def date_range_report(txns: DataFrame, start: str, end: str) -> DataFrame:
    """Rows per day partition from ``start`` to ``end`` ('yyyyMMdd', both included); 0 for empty days."""
    days = _days(txns.sparkSession, start, end)
    counted = (day_partition(txns).filter(F.col("dt").between(start, end))
               .groupBy("dt").agg(F.count(F.lit(1)).alias("rows_loaded")))
    return days.join(counted, "dt", "left").select("dt", F.coalesce("rows_loaded", F.lit(0)).cast("bigint")
                                                   .alias("rows_loaded"))


def _clear_partitions(shape: DataFrame, path: str, column: str, values: list) -> None:
    """Overwrite partitions that have no rows any more with none; dynamic overwriting leaves them as they were."""
    for value in values:
        shape.limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def backfill_date_range(txns: DataFrame, table_path: str, start: str, end: str) -> DataFrame:
    """Reload the day partitions ``start``..``end`` of a table partitioned by ``dt``; return the report.

    Dynamic partition overwrite replaces the days that have rows; those of
    the range that have none are emptied. Days outside the range are never
    touched, and a rerun gives the same partitions. The report is read back from the table.
    """
    rows = day_partition(txns).filter(F.col("dt").between(start, end))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt")
     .parquet(table_path))
    _clear_partitions(rows.drop("dt"), table_path, "dt", [
        r.dt for r in _days(txns.sparkSession, start, end).join(rows.select("dt").distinct(), "dt", "left_anti").collect()])
    loaded = txns.sparkSession.read.parquet(table_path).filter(F.col("dt").between(start, end))
    days = _days(txns.sparkSession, start, end)
    counted = loaded.groupBy(F.col("dt").cast("string").alias("dt")).agg(F.count(F.lit(1)).alias("rows_loaded"))
    return days.join(counted, "dt", "left").select("dt", F.coalesce("rows_loaded", F.lit(0)).cast("bigint")
                                                   .alias("rows_loaded"))


def txn_away_from_home(txns: DataFrame) -> DataFrame:
    """Transactions made outside the user's home location.

    The home location is the user's most frequent location (ties to the
    first in binary order). Counts per (user, location) combine map-side;
    the home table has one row per user and is joined back by user.
    """
    counts = txns.groupBy("user_id", "occurred_location").agg(F.count(F.lit(1)).alias("n"))
    home = counts.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("occurred_location").alias("loc"))).alias("_h")).select(
        "user_id", F.col("_h.loc").alias("home_location"))
    return txns.join(home, "user_id").filter(F.col("occurred_location") != F.col("home_location")).select(
        "ingest_id", "user_id", "occurred_location", "home_location", "amount", "occurred_time_stamp")


def txn_balance_breaks(deduped: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Transactions whose balance is not the user's previous balance plus the amount.

    Per user in event-time order (occurred_time_stamp, then id) over
    de-duplicated transactions with a time stamp; the first transaction of
    a user has no previous balance and is never a break. The previous row
    comes from the chunked running scan, so a hot user is not held in one task.
    """
    from eventlens.operators.running import latest_before, prefix_aggregate

    timed = deduped.filter(F.col("occurred_time_stamp") > 0)
    order = ["occurred_time_stamp", "id", "ingest_id"]
    chunk = F.floor(F.col("occurred_time_stamp") / (chunk_seconds * 1000)).cast("bigint")
    prev = latest_before("_prev", F.struct(*order), F.col("balance"))
    scanned = prefix_aggregate(timed, ["user_id"], order, [prev], chunk, include_current=False)
    expected = (F.col("_prev.v") + F.col("amount")).cast(MONEY)
    return scanned.filter(F.col("_prev").isNotNull() & (expected != F.col("balance"))).select(
        "ingest_id", "user_id", "id", "occurred_time_stamp", F.col("_prev.v").alias("previous_balance"), "amount",
        "balance", (F.col("balance") - expected).cast(SUM_MONEY).alias("difference"))


def txn_weekday_shard_rows(txns: DataFrame, base: int = 1) -> DataFrame:
    """Transactions with a time, tagged with their UTC weekday shard (Monday = base ... Sunday = base + 6)."""
    shard = (F.weekday("occurred_time") + F.lit(base)).cast("int")
    return txns.filter(F.col("occurred_time").isNotNull()).select(
        "ingest_id", "id", "user_id", "amount", "type", "balance", "occurred_location", "occurred_time",
        shard.alias("shard"), F.concat(F.lit("transaction_"), shard.cast("string")).alias("shard_table"))


def write_weekday_shards(txns: DataFrame, path: str, quarantine_path: str) -> None:
    """Write one folder per shard table; a rerun replaces all of them.
    """
    rows = txn_weekday_shard_rows(txns)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("shard_table").parquet(path))
    filled = {row.shard_table for row in rows.select("shard_table").distinct().collect()}
    _clear_partitions(rows.drop("shard_table"), path, "shard_table", sorted(
        {f"transaction_{day}" for day in range(1, 8)} - filled))
    txns.filter(F.col("occurred_time").isNull()).write.mode("overwrite").parquet(quarantine_path)


def _escape_tag(col: Column) -> Column:
    """Backslash-escape commas, equals signs and spaces of a line-protocol tag value."""
    return F.regexp_replace(col, r"([,= ])", r"\\$1")


def txn_timeseries_points(txns: DataFrame, measurement: str = "transaction_log") -> DataFrame:
    """Each transaction with a time as a line-protocol point; empty tags are left out."""
    def tag(key: str, value: Column) -> Column:
        return F.when(value != "", F.concat(F.lit(f",{key}="), _escape_tag(value))).otherwise(F.lit(""))

    time_ms = F.unix_millis("occurred_time")
    point = F.concat(
        F.lit(measurement),
        tag("location", F.col("occurred_location")),
        tag("type", F.col("type")),
        tag("userId", F.col("user_id").cast("string")),
        F.lit(' amount="'), F.col("amount").cast("string"), F.lit('" '),
        time_ms.cast("string"),
    )
    return txns.filter(F.col("occurred_time").isNotNull()).select(
        "ingest_id", point.alias("point"), time_ms.alias("time_ms"))


def undated_txns(txns: DataFrame) -> DataFrame:
    """Transactions without an occurrence time, which have no place in a time series or a per-second sequence."""
    return txns.filter(F.col("occurred_time").isNull()).select(*TXN_COLUMNS, F.lit("no_time").alias("reason"))


def write_timeseries(txns: DataFrame, points_path: str, quarantine_path: str) -> None:
    """Write the points as text lines and the transactions without a time as a table, from one computation."""
    kept = txns.persist()
    try:
        write_points(txn_timeseries_points(kept), points_path)
        write_table(undated_txns(kept), quarantine_path)
    finally:
        kept.unpersist()


def write_sequence_ids(txns: DataFrame, ids_path: str, quarantine_path: str) -> None:
    """Write the sequence ids and the transactions without a time as two tables, from one computation."""
    kept = txns.persist()
    try:
        write_table(txn_sequence_ids(kept), ids_path)
        write_table(undated_txns(kept), quarantine_path)
    finally:
        kept.unpersist()


def txn_json_lines(txns: DataFrame) -> DataFrame:
    """Typed transactions back to JSON objects whose values are all strings; NULL values are omitted."""
    obj = F.struct(
        F.col("id").cast("string").alias("id"),
        F.col("user_id").cast("string").alias("userId"),
        F.col("amount").cast("string").alias("amount"),
        F.col("type").alias("type"),
        F.col("balance").cast("string").alias("balance"),
        F.col("occurred_location").alias("occurredLocation"),
        F.date_format("occurred_time", "yyyy-MM-dd HH:mm:ss.SSS").alias("occurredTime"),
        F.col("occurred_time_stamp").cast("string").alias("occurredTimeStamp"),
    )
    return txns.select("ingest_id", F.to_json(obj, {"ignoreNullFields": "true"}).alias("json"))


def txn_dedup(txns: DataFrame) -> DataFrame:
    """Drop re-sent transactions: the first arrival of each id stays; id 0 (unknown) is always kept.

    One aggregation over the input: rows group by their id, except rows with
    id 0, which form groups of one (keyed by their ingest id). A max of an
    arrival-ordered struct combines map-side, unlike a window that would sort
    every row of a popular id in one task.
    """
    cols = ["ingest_id", "id", "user_id", "amount", "type", "balance", "occurred_location", "occurred_time_stamp"]
    unknown = F.col("id") == 0
    first = (txns.groupBy(F.when(~unknown, F.col("id")).alias("_id"), F.when(unknown, F.col("ingest_id")).alias("_one"))
             .agg(F.max(F.struct(_arrival_rank().alias("a"), F.struct(*cols).alias("row"))).alias("_m")))
    return first.select("_m.row.*")


def txn_amount_quantiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per type: count, exact extremes and approximate median and 95th percentile.

    ``percentile_approx`` keeps a mergeable quantile summary per group with a
    rank error of about 1/accuracy of the group size.
    """
    return txns.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("amount").alias("min_amount"),
        F.percentile_approx("amount", 0.5, accuracy).cast(MONEY).alias("p50"),
        F.percentile_approx("amount", 0.95, accuracy).cast(MONEY).alias("p95"),
        F.max("amount").alias("max_amount"),
    )


def txn_daily_user_balance(deduped: DataFrame) -> DataFrame:
    """Per user and UTC day: count, net amount and the balance after the day's last transaction."""
    day = F.to_date(F.timestamp_millis(event_millis()))
    last = F.max(F.struct(F.col("occurred_time_stamp").alias("t"), (-F.col("ingest_id")).alias("i"),
                          F.col("balance").alias("b")))
    return (deduped.filter(event_millis() > 0)
            .groupBy("user_id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(SUM_MONEY).alias("net_amount"),
                 last.alias("_l"))
            .select("user_id", "day", "txn_count", "net_amount", F.col("_l.b").alias("closing_balance")))


def txn_sequence_ids(txns: DataFrame) -> DataFrame:
    """Id = occurrence second 'yyyyMMddHHmmss' + a 4-digit counter in (received_at, ingest_id) order.

    A second holding more than 9999 transactions fails the job. The window
    is partitioned by second, so no partition holds more than one second's
    rows.
    """
    timed = txns.filter(F.col("occurred_time").isNotNull())
    second = F.unix_seconds("occurred_time")
    w = Window.partitionBy("_s").orderBy("received_at", "ingest_id")
    numbered = timed.select("ingest_id", "received_at", "occurred_time", second.alias("_s")).withColumn(
        "_n", F.row_number().over(w))
    checked = numbered.withColumn(
        "_n", F.when(F.col("_n") <= 9999, F.col("_n")).otherwise(
            F.raise_error(F.lit("more than 9999 transactions in one second"))))
    return checked.select("ingest_id", F.concat(F.date_format("occurred_time", "yyyyMMddHHmmss"),
                                                F.lpad(F.col("_n").cast("string"), 4, "0")).alias("seq_id"))


def reduce_by_key(txns: DataFrame) -> DataFrame:
    """Exact total amount per user."""
    return txns.groupBy("user_id").agg(F.sum("amount").cast(SUM_MONEY).alias("total_amount"))


def global_aggregate(txns: DataFrame) -> DataFrame:
    """One row of whole-table totals, also for empty input."""
    return txns.agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(SUM_MONEY).alias("amount_sum"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.count_distinct("user_id").alias("distinct_users"),
    )


def split_by_cents(txns: DataFrame) -> DataFrame:
    """Route by the sign-keeping remainder of cents mod 2: 0 → 'even', 1 → 'odd'; -1 reaches neither."""
    cents = (F.col("amount") * 100).cast("bigint")
    rem = cents % 2
    return (txns.select("ingest_id", "amount", F.when(rem == 0, F.lit("even")).when(rem == 1, F.lit("odd"))
                        .alias("route"))
            .filter(F.col("route").isNotNull()))


def write_cent_routes(txns: DataFrame, even_path: str, odd_path: str) -> None:
    """Write the even and odd routes as their own outputs."""
    write_routes(split_by_cents(txns), "route", {"even": (even_path, ["ingest_id", "amount"]),
                                                 "odd": (odd_path, ["ingest_id", "amount"])})


def user_buckets(txns: DataFrame, buckets: int = 8) -> DataFrame:
    """Each transaction with bucket = user_id mod ``buckets`` (non-negative)."""
    return txns.select("ingest_id", "user_id", F.pmod("user_id", F.lit(buckets)).cast("int").alias("bucket"))


def write_user_buckets(txns: DataFrame, path: str, buckets: int = 8) -> None:
    """One folder per bucket; each user's rows land in a single folder."""
    rows = user_buckets(txns, buckets)
    rows.repartition(buckets, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def partition_profile(txns: DataFrame, buckets: int = 4) -> DataFrame:
    """Per bucket (ingest_id mod ``buckets``): rows and largest amount, plus the sum of all bucket maxima."""
    per = txns.groupBy(F.pmod("ingest_id", F.lit(buckets)).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("amount").alias("max_amount"))
    # One row per bucket: the bucket count is the parameter, so the global sum is tiny.
    return per.withColumn("sum_of_maxima", F.sum("max_amount").over(Window.partitionBy()).cast(SUM_MONEY))


def two_level_aggregate(txns: DataFrame, buckets: int = 2) -> DataFrame:
    """Per user: sum over buckets (ingest_id mod ``buckets``) of max(0, the bucket's largest amount)."""
    per = txns.groupBy("user_id", F.pmod("ingest_id", F.lit(buckets)).alias("_b")).agg(
        F.greatest(F.max("amount"), F.lit(0).cast(MONEY)).alias("m"))
    return per.groupBy("user_id").agg(F.sum("m").cast(SUM_MONEY).alias("result"))


def sample_rows(txns: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A repeatable Bernoulli sample: a row is kept when a seeded hash of its id falls under ``fraction``.

    The hash of ``ingest_id`` decides, so the choice does not depend on how
    rows are split into tasks or on their order.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), "ingest_id"), F.lit(1 << 52)) / float(1 << 52)
    return txns.filter(u < fraction).select("ingest_id", "user_id", "amount")


def take_smallest(txns: DataFrame, k: int = 10) -> DataFrame:
    """The k smallest amounts (largest expenses), ties by ingest_id, ranked 1..k."""
    order = [F.col("amount").asc(), F.col("ingest_id").asc()]
    top = txns.select("ingest_id", "user_id", "amount").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

# Typed transactions parsed in DuckDB SQL over a view named txn_json.
TXN_ROWS_CTE = """
kept AS (
  SELECT ingest_id, timezone('UTC', received_at) AS received_at, payload
  FROM txn_json
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_exists(payload, '$.userId') AND json_exists(payload, '$.amount')
), fields AS (
  SELECT ingest_id, received_at,
         json_extract_string(payload, '$.id') AS id_t,
         json_extract_string(payload, '$.userId') AS user_t,
         json_extract_string(payload, '$.amount') AS amount_t,
         json_extract_string(payload, '$.type') AS type_t,
         json_extract_string(payload, '$.balance') AS balance_t,
         json_extract_string(payload, '$.occurredLocation') AS loc_t,
         json_extract_string(payload, '$.occurredTime') AS time_t,
         json_extract_string(payload, '$.occurredTimeStamp') AS stamp_t
  FROM kept
), typed AS (
  SELECT ingest_id, received_at,
         CASE WHEN id_t IS NULL THEN 0 WHEN regexp_full_match(id_t, '-?[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS id,
         CASE WHEN user_t IS NULL THEN 0 WHEN regexp_full_match(user_t, '-?[0-9]+') THEN TRY_CAST(user_t AS BIGINT) END
           AS user_id,
         CASE WHEN regexp_full_match(amount_t, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(amount_t AS DECIMAL(18,2)) END
           AS amount,
         coalesce(type_t, '') AS type,
         CASE WHEN regexp_full_match(balance_t, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(balance_t AS DECIMAL(18,2)) END
           AS balance,
         coalesce(loc_t, '') AS occurred_location,
         time_t,
         CASE WHEN regexp_full_match(time_t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}')
              THEN TRY_STRPTIME(time_t, '%Y-%m-%d %H:%M:%S.%g') END AS occurred_time,
         CASE WHEN stamp_t IS NULL THEN 0 WHEN regexp_full_match(stamp_t, '-?[0-9]+') THEN TRY_CAST(stamp_t AS BIGINT) END
           AS occurred_time_stamp
  FROM fields
), txn_rows AS (
  SELECT * EXCLUDE (time_t) FROM typed
  WHERE id IS NOT NULL AND user_id IS NOT NULL AND occurred_time_stamp IS NOT NULL AND amount IS NOT NULL
    AND balance IS NOT NULL AND NOT (time_t IS NOT NULL AND occurred_time IS NULL)
)
"""
TXN_ROWS_SQL = "WITH " + TXN_ROWS_CTE


TXN_INGEST_SQL = TXN_ROWS_SQL + """
SELECT ingest_id, received_at, id, user_id, amount, type, balance, occurred_location, occurred_time,
       occurred_time_stamp
FROM txn_rows
"""

TXN_WINDOW_SUMMARY_SQL = TXN_ROWS_SQL + """
SELECT user_id, occurred_location,
       make_timestamp(CAST(floor(occurred_time_stamp / 60000.0) AS BIGINT) * 60000000) AS window_start,
       make_timestamp(CAST(floor(occurred_time_stamp / 60000.0) AS BIGINT) * 60000000 + 60000000) AS window_end,
       CAST(sum(amount) FILTER (WHERE amount > 0) AS DECIMAL(28,2)) AS income_amount,
       nullif(count(*) FILTER (WHERE amount > 0), 0) AS income_count,
       CAST(sum(amount) FILTER (WHERE amount <= 0) AS DECIMAL(28,2)) AS expense_amount,
       nullif(count(*) FILTER (WHERE amount <= 0), 0) AS expense_count,
       count(*) AS total_count,
       max(occurred_time_stamp) AS latest_time_stamp,
       first(occurred_time ORDER BY occurred_time_stamp DESC, received_at ASC, ingest_id ASC) AS latest_occurred_time,
       first(balance ORDER BY occurred_time_stamp DESC, received_at ASC, ingest_id ASC) AS balance
FROM txn_rows
GROUP BY user_id, occurred_location, CAST(floor(occurred_time_stamp / 60000.0) AS BIGINT)
"""

REDUCE_BY_KEY_SQL = TXN_ROWS_SQL + """
SELECT user_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM txn_rows GROUP BY user_id
"""

TXN_FREQUENT_ACTIVITY_SQL = "SELECT * FROM (" + TXN_WINDOW_SUMMARY_SQL + ") WHERE total_count >= 2"

TXN_WEEKDAY_SHARDS_SQL = TXN_ROWS_SQL + """
SELECT ingest_id, id, user_id, amount, type, balance, occurred_location, occurred_time,
       CAST(isodow(occurred_time) AS INTEGER) AS shard, 'transaction_' || isodow(occurred_time) AS shard_table
FROM txn_rows WHERE occurred_time IS NOT NULL
"""

TXN_TIMESERIES_SQL = TXN_ROWS_SQL + """
SELECT ingest_id,
       'transaction_log'
       || CASE WHEN occurred_location <> '' THEN ',location=' || regexp_replace(occurred_location, '([,= ])', '\\\\\\1', 'g') ELSE '' END
       || CASE WHEN type <> '' THEN ',type=' || regexp_replace(type, '([,= ])', '\\\\\\1', 'g') ELSE '' END
       || ',userId=' || CAST(user_id AS VARCHAR)
       || ' amount="' || CAST(amount AS VARCHAR) || '" ' || CAST(epoch_ms(occurred_time) AS VARCHAR) AS point,
       epoch_ms(occurred_time) AS time_ms
FROM txn_rows WHERE occurred_time IS NOT NULL
"""

TXN_DEDUP_SQL = TXN_ROWS_SQL + """
SELECT ingest_id, id, user_id, amount, type, balance, occurred_location, occurred_time_stamp FROM txn_rows
WHERE id = 0
UNION ALL
SELECT ingest_id, id, user_id, amount, type, balance, occurred_location, occurred_time_stamp FROM txn_rows
WHERE id <> 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, ingest_id) = 1
"""

TXN_DAILY_USER_BALANCE_SQL = "WITH deduped AS (" + TXN_DEDUP_SQL + """)
SELECT user_id, CAST(make_timestamp(occurred_time_stamp * 1000) AS DATE) AS day, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS net_amount,
       first(balance ORDER BY occurred_time_stamp DESC, ingest_id ASC) AS closing_balance
FROM deduped WHERE occurred_time_stamp > 0 GROUP BY 1, 2
"""

SEQUENCE_IDS_SQL = TXN_ROWS_SQL + """
SELECT ingest_id,
       strftime(occurred_time, '%Y%m%d%H%M%S')
       || lpad(CAST(row_number() OVER (PARTITION BY date_trunc('second', occurred_time)
                                      ORDER BY received_at, ingest_id) AS VARCHAR), 4, '0') AS seq_id
FROM txn_rows WHERE occurred_time IS NOT NULL
"""

GLOBAL_AGGREGATE_SQL = TXN_ROWS_SQL + """
SELECT count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum, min(amount) AS min_amount,
       max(amount) AS max_amount, count(DISTINCT user_id) AS distinct_users
FROM txn_rows
"""

SPLIT_BY_CENTS_SQL = TXN_ROWS_SQL + """
SELECT ingest_id, amount, CASE WHEN CAST(amount * 100 AS BIGINT) % 2 = 0 THEN 'even' ELSE 'odd' END AS route
FROM txn_rows WHERE CAST(amount * 100 AS BIGINT) % 2 IN (0, 1)
"""

USER_BUCKETS_SQL = TXN_ROWS_SQL + """
SELECT ingest_id, user_id, CAST(((user_id % 8) + 8) % 8 AS INTEGER) AS bucket FROM txn_rows
"""

PARTITION_PROFILE_SQL = TXN_ROWS_SQL + """
, per AS (
  SELECT CAST(((ingest_id % 4) + 4) % 4 AS INTEGER) AS bucket, count(*) AS rows, max(amount) AS max_amount
  FROM txn_rows GROUP BY 1
)
SELECT bucket, rows, max_amount, CAST(sum(max_amount) OVER () AS DECIMAL(28,2)) AS sum_of_maxima FROM per
"""

TWO_LEVEL_AGGREGATE_SQL = TXN_ROWS_SQL + """
, per AS (
  SELECT user_id, ((ingest_id % 2) + 2) % 2 AS b, greatest(max(amount), 0) AS m FROM txn_rows GROUP BY 1, 2
)
SELECT user_id, CAST(sum(m) AS DECIMAL(28,2)) AS result FROM per GROUP BY user_id
"""

TAKE_SMALLEST_SQL = TXN_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY amount, ingest_id) AS INTEGER) AS rank, ingest_id, user_id, amount
FROM txn_rows ORDER BY amount, ingest_id LIMIT 10
"""

DATE_RANGE_REPORT_SQL = TXN_ROWS_SQL + """
, days AS (
  SELECT strftime(d, '%Y%m%d') AS dt FROM range(DATE '2026-03-03', DATE '2026-03-06' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), counted AS (
  SELECT strftime(occurred_time, '%Y%m%d') AS dt, count(*) AS n FROM txn_rows WHERE occurred_time IS NOT NULL GROUP BY 1
)
SELECT days.dt, coalesce(counted.n, 0) AS rows_loaded FROM days LEFT JOIN counted USING (dt)
"""

TXN_AWAY_FROM_HOME_SQL = TXN_ROWS_SQL + """
, counts AS (SELECT user_id, occurred_location, count(*) AS n FROM txn_rows GROUP BY ALL),
  home AS (SELECT user_id, first(occurred_location ORDER BY n DESC, occurred_location) AS home_location
           FROM counts GROUP BY user_id)
SELECT t.ingest_id, t.user_id, t.occurred_location, h.home_location, t.amount, t.occurred_time_stamp
FROM txn_rows t JOIN home h USING (user_id) WHERE t.occurred_location <> h.home_location
"""

TXN_BALANCE_BREAKS_SQL = "WITH deduped AS (" + TXN_DEDUP_SQL + """)
, ordered AS (
  SELECT *, lag(balance) OVER (PARTITION BY user_id ORDER BY occurred_time_stamp, id) AS previous_balance
  FROM deduped WHERE occurred_time_stamp > 0
)
SELECT ingest_id, user_id, id, occurred_time_stamp, previous_balance, amount, balance,
       CAST(balance - CAST(previous_balance + amount AS DECIMAL(18,2)) AS DECIMAL(28,2)) AS difference
FROM ordered WHERE previous_balance IS NOT NULL AND CAST(previous_balance + amount AS DECIMAL(18,2)) <> balance
"""

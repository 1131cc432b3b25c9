"""Service-log jobs: parse request lines, then per-minute volume, peak rate and drill-down.

A log line is ``request_id,epoch_seconds,service,service_ip,method,return_code[,...]``.
Every statistic below is an aggregation that Spark combines map-side
before shuffling, so a bursty instance contributes one partial row per
task and key rather than one row per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import compute_once
from eventlens.functions.numbers import epoch_seconds_in_range, integer_or_null
from eventlens.functions.text import split_keep_inner
from eventlens.operators.lateness import with_watermark
from eventlens.sinks.tables import write_routes

LOG_COLUMNS = ["line_id", "received_at", "request_id", "ts", "service", "service_ip", "method", "return_code"]
QUARANTINE_COLUMNS = ["line_id", "received_at", "line", "reason"]


# A line with at least six fields once trailing empty fields are dropped: five commas,
# then at least one character other than a comma somewhere after the fifth.
SIX_FIELDS = r"\A[^,]*,[^,]*,[^,]*,[^,]*,[^,]*,(?s:.*)[^,]"
# The same, with the second field an optional '-' and ASCII digits (captured).
SIX_FIELDS_EPOCH = r"\A[^,]*,(-?[0-9]+),[^,]*,[^,]*,[^,]*,(?s:.*)[^,]"


#: A request's cost in milliseconds, the seventh field.
COST_TEXT = r"\A[0-9]{1,18}\z"


def _reason(epoch: Column) -> Column:
    line = F.col("line")
    return (F.when(line.isNull() | (line == ""), F.lit("empty"))
            .when(epoch.isNotNull() & epoch_seconds_in_range(epoch), F.lit(None).cast("string"))
            .when(~line.rlike(SIX_FIELDS), F.lit("too_few_fields"))
            .otherwise(F.lit("bad_time")))


def parse_log_lines(raw: DataFrame) -> DataFrame:
    """Parse every raw line; ``reason`` is NULL for a valid line, else why it is rejected.

    Fields are split on ',' after dropping trailing empty fields. A line needs
    six fields and an epoch second (optional '-' and ASCII digits) within
    years 1-9999. Text fields are kept verbatim.

    Validity is decided by anchored regular expressions on the raw line, so
    a filter on ``reason`` that Catalyst pushes below the projection stays
    cheap; the split into fields then runs once per kept line.
    """
    fields = split_keep_inner("line", ",")
    epoch = F.regexp_extract(F.col("line"), SIX_FIELDS_EPOCH, 1).try_cast("bigint")
    with_epoch = compute_once(raw.select("line_id", "received_at", "line"), "_epoch", epoch)
    flagged = with_epoch.select("line_id", "received_at", "line", _reason(F.col("_epoch")).alias("reason"))
    epoch_field = integer_or_null(F.get("_f", 1))
    return flagged.select("*", fields.alias("_f")).select(
        "line_id", "received_at", "line", "reason",
        F.get("_f", 0).alias("request_id"),
        F.when(F.col("reason").isNull(), F.timestamp_seconds(F.when(epoch_seconds_in_range(epoch_field), epoch_field))).alias("ts"),
        F.get("_f", 2).alias("service"),
        F.get("_f", 3).alias("service_ip"),
        F.get("_f", 4).alias("method"),
        F.get("_f", 5).alias("return_code"),
        F.when(F.get("_f", 6).rlike(COST_TEXT), F.get("_f", 6).try_cast("bigint")).alias("cost_ms"),
    )


def log_ingest(raw: DataFrame) -> DataFrame:
    """Valid request rows of the raw log, one per valid line (repeats kept)."""
    return parse_log_lines(raw).filter(F.col("reason").isNull()).select(*LOG_COLUMNS)


def log_quarantine(raw: DataFrame) -> DataFrame:
    """Invalid lines with their id, text and reason."""
    return parse_log_lines(raw).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def write_log_ingest(raw: DataFrame, rows_path: str, quarantine_path: str) -> None:
    """Parse once and write typed rows and quarantined lines as two tables."""
    parsed = parse_log_lines(raw).withColumn(
        "_route", F.when(F.col("reason").isNull(), "rows").otherwise("quarantine"))
    write_routes(parsed, "_route", {
        "rows": (rows_path, LOG_COLUMNS),
        "quarantine": (quarantine_path, QUARANTINE_COLUMNS),
    })


def _second(ts: Column) -> Column:
    return F.unix_seconds(ts)


def _minute_of(second: Column) -> Column:
    return F.floor(second / 60).cast("bigint") * 60


def per_second_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Requests per (minute, keys, second); ``minute`` and ``second`` are epoch seconds.

    ``minute`` is a function of ``second`` and only rides along so that later
    aggregations by minute can be planned over it.
    """
    sec = _second(F.col("ts"))
    return (
        rows.select(*keys, sec.alias("second"))
        .groupBy(_minute_of(F.col("second")).alias("minute"), *keys, "second")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _histogram(second: str = "second", n: str = "n") -> Column:
    """Map second -> count with keys in ascending order."""
    return F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(second), F.col(n)))))


def _peak(second: str = "second", n: str = "n") -> Column:
    """Struct (n, -second) maximal at the largest count, earliest second first."""
    return F.max(F.struct(F.col(n).alias("n"), (-F.col(second)).alias("neg_second")))


def peaks_from_second_counts(per_sec: DataFrame) -> DataFrame:
    """Per (minute, service, ip): total, peak and histogram from counts per second.

    ``per_sec`` has minute and second (epoch seconds), service, service_ip
    and n; each (minute, service, ip, second) may appear several times (for
    example once per method and code) and is summed first.
    """
    summed = per_sec.groupBy("minute", "service", "service_ip", "second").agg(F.sum("n").alias("n"))
    per_min = summed.groupBy("minute", "service", "service_ip").agg(
        F.sum("n").alias("total_count"),
        _peak().alias("_peak"),
        _histogram().alias("second_counts"),
    )
    return per_min.select(
        F.timestamp_seconds("minute").alias("window_start"),
        F.timestamp_seconds(F.col("minute") + 60).alias("window_end"),
        "service", "service_ip",
        F.col("total_count").cast("bigint").alias("total_count"),
        F.col("_peak.n").cast("bigint").alias("max_qps"),
        F.timestamp_seconds(-F.col("_peak.neg_second")).alias("peak_second"),
        "second_counts",
    )


def log_peak_rate(rows: DataFrame) -> DataFrame:
    """Per one-minute window, service and ip: total, per-second histogram and peak rate.

    Two aggregations: requests per second (combined map-side, so a hot
    instance ships one partial count per task and second), then per minute
    over at most 60 rows per group.
    """
    return peaks_from_second_counts(per_second_counts(rows, ["service", "service_ip"]))


def classify_late_lines(rows: DataFrame, delay_ms: int = 1000) -> DataFrame:
    """Valid log rows with the watermark they met in arrival order and ``dropped`` for closed minutes.

    The watermark at a line is the largest ts among valid lines that arrived
    earlier (by received_at, then line_id) minus ``delay_ms``; a line is
    dropped when its minute's end minus 1 ms is at or below it.
    """
    marked = with_watermark(rows, "ts", ["received_at", "line_id"], "received_at", delay_ms, extra_ms=0)
    minute_end_ms = (F.floor(F.unix_seconds("ts") / 60).cast("bigint") * 60 + 60) * 1000
    dropped = F.col("watermark").isNotNull() & (minute_end_ms - 1 <= F.unix_millis("watermark"))
    return marked.withColumn("dropped", dropped)


def log_peak_stream_result(rows: DataFrame, delay_ms: int = 1000) -> DataFrame:
    """The final rows of the continuous peak-rate job: :func:`log_peak_rate` over lines not dropped late."""
    kept = classify_late_lines(rows, delay_ms).filter(~F.col("dropped")).drop("watermark", "dropped")
    return log_peak_rate(kept)


def child_second_counts(rows: DataFrame) -> DataFrame:
    """Requests per (minute, service, ip, method, code, second), combined map-side."""
    sec = _second(F.col("ts"))
    base = rows.select("service", "service_ip", "method", "return_code", sec.alias("second"))
    return (base.groupBy(_minute_of(F.col("second")).alias("minute"), "service", "service_ip", "method",
                         "return_code", "second")
            .agg(F.count(F.lit(1)).alias("n")))


def drilldown_from_child_seconds(child_sec: DataFrame, odd_minutes_only: bool = True) -> DataFrame:
    """Children of each parent minute with their count in the parent's peak second.

    The per-second child counts are hash-partitioned once by (minute,
    service, ip); the parent totals, the parent peak, the child histograms
    and the join between them all reuse that partitioning.
    """
    if odd_minutes_only:
        child_sec = child_sec.filter(F.pmod(F.floor(F.col("minute") / 60), F.lit(2)) == 1)
    child_sec = child_sec.repartition("minute", "service", "service_ip")
    parent_peak = (
        child_sec.groupBy("minute", "service", "service_ip", "second").agg(F.sum("n").alias("n"))
        .groupBy("minute", "service", "service_ip").agg(_peak().alias("_peak"))
        .select("minute", "service", "service_ip", (-F.col("_peak.neg_second")).alias("peak"))
    )
    children = child_sec.groupBy("minute", "service", "service_ip", "method", "return_code").agg(
        F.sum("n").alias("child_count"), _histogram().alias("second_counts"))
    joined = children.join(parent_peak, ["minute", "service", "service_ip"], "inner")
    return joined.select(
        F.timestamp_seconds("minute").alias("window_start"),
        "service", "service_ip", "method", "return_code",
        F.col("child_count").cast("bigint").alias("child_count"),
        "second_counts",
        F.timestamp_seconds("peak").alias("peak_second"),
        F.try_element_at("second_counts", F.col("peak")).cast("bigint").alias("count_at_peak"),
    )


def log_peak_drilldown(rows: DataFrame, odd_minutes_only: bool = True) -> DataFrame:
    """Children (method, return code) of each minute's parent with their count in the parent's peak second.

    The odd-minute filter is applied to the rows before any aggregation;
    the job shuffles twice in total.
    """
    if odd_minutes_only:
        rows = rows.filter(F.pmod(F.floor(F.unix_seconds("ts") / 60), F.lit(2)) == 1)
    return drilldown_from_child_seconds(child_second_counts(rows), odd_minutes_only=False)


def log_peak_minutes_top_k(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest (minute, service, ip) peaks: largest max_qps, then total, then earliest.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so no task sorts the whole result.
    """
    peaks = log_peak_rate(rows).select("window_start", "service", "service_ip", "max_qps",
                                       "peak_second", "total_count")
    order = [F.col("max_qps").desc(), F.col("total_count").desc(), F.col("window_start").asc(),
             F.col("service").asc(), F.col("service_ip").asc()]
    top = peaks.orderBy(*order).limit(k)
    # k rows only: numbering them on one partition is free.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def log_distinct_requests_approx(rows: DataFrame, lg_entries: int = 13) -> DataFrame:
    """Per hour and service: exact request count and an estimate of distinct request ids.

    The estimate comes from a sketch of 2 ** ``lg_entries`` hashes: exact below
    that many ids, about 1.1% relative standard error above it with 13.
    """
    return rows.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "service").agg(
        F.count(F.lit(1)).alias("requests"),
        F.theta_sketch_estimate(F.theta_sketch_agg("request_id", lg_entries)).cast("bigint").alias("distinct_requests"))


def log_service_ip_inventory(rows: DataFrame) -> DataFrame:
    """Per (service, ip): first and last request time, request count and sorted distinct methods."""
    return rows.groupBy("service", "service_ip").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("requests"),
        F.array_sort(F.collect_set("method")).alias("methods"),
    )


def log_salted_preaggregate(rows: DataFrame, salt_buckets: int = 1) -> DataFrame:
    """Requests per (minute, service, ip, method, code, second).

    Spark's partial aggregation already merges a hot instance's rows
    map-side, so by default no salt is used. With ``salt_buckets > 1`` the
    counts are first taken per salt (a hash of the line id) and then summed,
    which spreads one key over several reducers; the result is the same.
    """
    sec = _second(F.col("ts"))
    keys = ["minute", "service", "service_ip", "method", "return_code", "second"]
    base = rows.select("line_id", "service", "service_ip", "method", "return_code", sec.alias("second"))
    base = base.withColumn("minute", _minute_of(F.col("second")))
    if salt_buckets > 1:
        salted = (base.withColumn("_salt", F.pmod(F.xxhash64("line_id"), F.lit(salt_buckets)))
                  .groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("n")))
        counted = salted.groupBy(*keys).agg(F.sum("n").alias("n"))
    else:
        counted = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        F.timestamp_seconds("minute").alias("window_start"),
        "service", "service_ip", "method", "return_code",
        F.timestamp_seconds("second").alias("second"),
        F.col("n").cast("bigint").alias("request_count"),
    )


def merge_count_maps(maps: Column) -> Column:
    """Merge an array of count maps into one, adding the counts of equal keys (a missing key counts 0)."""
    empty = F.create_map().cast("map<bigint,bigint>")
    merged = F.aggregate(maps, empty, lambda acc, m: F.map_zip_with(
        acc, m, lambda _, a, b: F.coalesce(a, F.lit(0).cast("bigint")) + F.coalesce(b, F.lit(0).cast("bigint"))))
    return F.map_from_entries(F.array_sort(F.map_entries(merged)))


def merge_maps(peaks: DataFrame) -> DataFrame:
    """Merge per-minute second histograms into per-hour ones, adding the counts of equal keys.

    An hour holds at most sixty minute rows per (service, ip), so the group's
    maps are collected (bounded) and merged pairwise inside the JVM: one
    shuffle on top of the peak-rate job.
    """
    keyed = peaks.select(F.date_trunc("hour", "window_start").alias("hour_start"),
                         "service", "service_ip", "second_counts")
    return keyed.groupBy("hour_start", "service", "service_ip").agg(
        F.count(F.lit(1)).alias("minutes"), F.collect_list("second_counts").alias("_maps")).select(
        "hour_start", "service", "service_ip", "minutes", merge_count_maps(F.col("_maps")).alias("second_counts"))


def late_lines(rows: DataFrame, delay_ms: int = 1000) -> DataFrame:
    """Lines the continuous peak-rate job drops because their minute had already closed on arrival."""
    return classify_late_lines(rows, delay_ms).filter("dropped").select(
        "line_id", "received_at", "ts", "service", "service_ip", "watermark")


def error_rate(rows: DataFrame) -> DataFrame:
    """Per service and hour: requests, those with a return code other than '0', and their share."""
    failed = F.count(F.when(F.col("return_code") != "0", F.lit(1)))
    return rows.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "service").agg(
        F.count(F.lit(1)).alias("requests"), failed.alias("failed")).withColumn(
        "error_rate", F.col("failed") / F.col("requests"))


def failed_order_calls(rows: DataFrame) -> DataFrame:
    """Calls whose method contains the literal 'Order' and whose return code is not exactly '0'."""
    return rows.filter(F.col("method").contains("Order") & (F.col("return_code") != "0")).select(
        "line_id", "ts", "service", "method", "return_code")


def log_latency_report(raw: DataFrame) -> DataFrame:
    """Request cost per service, method and UTC hour; requests without a cost count as requests only.

    Percentiles are exact. They come from the number of requests per cost, so a busy method is counted map-side and
    only its distinct costs meet in one task.
    """
    keys = ["hour_start", "service", "method"]
    costs = parse_log_lines(raw).filter(F.col("reason").isNull()).groupBy(
        F.date_trunc("hour", "ts").alias("hour_start"), "service", "method", "cost_ms").agg(F.count(F.lit(1)).alias("n"))
    timed = F.when(F.col("cost_ms").isNotNull(), F.col("n"))
    group = Window.partitionBy(*keys)
    reached = F.sum(timed).over(group.orderBy("cost_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = costs.withColumns({"_reached": reached, "_timed": F.sum(timed).over(group)})

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("_reached") >= percent * F.col("_timed"), F.col("cost_ms"))).alias(f"p{percent}_cost_ms")

    total = F.sum(F.col("cost_ms").cast("decimal(38,0)") * F.col("n"))
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("requests"), F.coalesce(F.sum(timed), F.lit(0)).alias("timed_requests"),
        (total.cast("double") / F.sum(timed)).alias("avg_cost_ms"), percentile(50), percentile(95), percentile(99),
        F.max("cost_ms").alias("max_cost_ms"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

# Valid log rows, parsed in DuckDB SQL over a view named log_lines.
LOG_ROWS_CTE = """
split_lines AS (
  SELECT line_id, received_at,
         CASE WHEN line IS NULL OR line = '' THEN NULL
              WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM log_lines
), log_rows AS (
  SELECT line_id, timezone('UTC', received_at) AS received_at, f[1] AS request_id,
         TRY_CAST(f[2] AS BIGINT) AS sec, f[3] AS service, f[4] AS service_ip, f[5] AS method,
         f[6] AS return_code
  FROM split_lines
  WHERE f IS NOT NULL AND len(f) >= 6 AND regexp_full_match(f[2], '-?[0-9]+')
    AND TRY_CAST(f[2] AS BIGINT) BETWEEN -62135596800 AND 253402300799
)
"""
LOG_ROWS_SQL = "WITH " + LOG_ROWS_CTE


LOG_INGEST_SQL = LOG_ROWS_SQL + """
SELECT line_id, received_at, request_id, make_timestamp(sec * 1000000) AS ts, service, service_ip,
       method, return_code
FROM log_rows
"""

LOG_PEAK_RATE_SQL = LOG_ROWS_SQL + """
, per_second AS (
  SELECT CAST(floor(sec / 60.0) AS BIGINT) * 60 AS minute, service, service_ip, sec, count(*) AS n
  FROM log_rows GROUP BY ALL
)
SELECT make_timestamp(minute * 1000000) AS window_start, make_timestamp((minute + 60) * 1000000) AS window_end,
       service, service_ip, CAST(sum(n) AS BIGINT) AS total_count, CAST(max(n) AS BIGINT) AS max_qps,
       make_timestamp(first(sec ORDER BY n DESC, sec ASC) * 1000000) AS peak_second,
       map(list(sec ORDER BY sec), list(n ORDER BY sec)) AS second_counts
FROM per_second GROUP BY minute, service, service_ip
"""

LOG_PEAK_DRILLDOWN_SQL = LOG_ROWS_SQL + """
, child_sec AS (
  SELECT CAST(floor(sec / 60.0) AS BIGINT) * 60 AS minute, service, service_ip, method, return_code, sec,
         count(*) AS n
  FROM log_rows GROUP BY ALL
), parent_sec AS (
  SELECT minute, service, service_ip, sec, sum(n) AS n FROM child_sec GROUP BY ALL
), parent_peak AS (
  SELECT minute, service, service_ip, first(sec ORDER BY n DESC, sec ASC) AS peak
  FROM parent_sec GROUP BY ALL
)
SELECT make_timestamp(c.minute * 1000000) AS window_start, c.service, c.service_ip, c.method, c.return_code,
       CAST(sum(c.n) AS BIGINT) AS child_count,
       map(list(c.sec ORDER BY c.sec), list(c.n ORDER BY c.sec)) AS second_counts,
       make_timestamp(p.peak * 1000000) AS peak_second,
       CAST(sum(c.n) FILTER (WHERE c.sec = p.peak) AS BIGINT) AS count_at_peak
FROM child_sec c JOIN parent_peak p USING (minute, service, service_ip)
WHERE ((c.minute // 60) % 2 + 2) % 2 = 1
GROUP BY c.minute, c.service, c.service_ip, c.method, c.return_code, p.peak
"""

LOG_SERVICE_IP_INVENTORY_SQL = LOG_ROWS_SQL + """
SELECT service, service_ip, make_timestamp(min(sec) * 1000000) AS first_seen,
       make_timestamp(max(sec) * 1000000) AS last_seen, count(*) AS requests,
       list_sort(list_distinct(list(method))) AS methods
FROM log_rows GROUP BY service, service_ip
"""

LOG_SALTED_PREAGGREGATE_SQL = LOG_ROWS_SQL + """
SELECT make_timestamp(CAST(floor(sec / 60.0) AS BIGINT) * 60 * 1000000) AS window_start, service, service_ip,
       method, return_code, make_timestamp(sec * 1000000) AS second, count(*) AS request_count
FROM log_rows GROUP BY ALL
"""

FAILED_ORDER_CALLS_SQL = LOG_ROWS_SQL + """
SELECT line_id, make_timestamp(sec * 1000000) AS ts, service, method, return_code
FROM log_rows WHERE contains(method, 'Order') AND return_code <> '0'
"""

LOG_PEAK_MINUTES_TOP_K_SQL = LOG_ROWS_SQL + """
, per_second AS (
  SELECT CAST(floor(sec / 60.0) AS BIGINT) * 60 AS minute, service, service_ip, sec, count(*) AS n
  FROM log_rows GROUP BY ALL
), peaks AS (
  SELECT minute, service, service_ip, sum(n) AS total_count, max(n) AS max_qps,
         first(sec ORDER BY n DESC, sec ASC) AS peak
  FROM per_second GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY max_qps DESC, total_count DESC, minute, service, service_ip) AS INTEGER)
         AS rank,
       make_timestamp(minute * 1000000) AS window_start, service, service_ip, CAST(max_qps AS BIGINT) AS max_qps,
       make_timestamp(peak * 1000000) AS peak_second, CAST(total_count AS BIGINT) AS total_count
FROM peaks ORDER BY rank LIMIT 10
"""

MERGE_MAPS_SQL = LOG_ROWS_SQL + """
, per_second AS (
  SELECT CAST(floor(sec / 60.0) AS BIGINT) * 60 AS minute, service, service_ip, sec, count(*) AS n
  FROM log_rows GROUP BY ALL
)
SELECT date_trunc('hour', make_timestamp(minute * 1000000)) AS hour_start, service, service_ip,
       count(DISTINCT minute) AS minutes, map(list(sec ORDER BY sec), list(n ORDER BY sec)) AS second_counts
FROM per_second GROUP BY 1, 2, 3
"""

LATE_LINES_SQL = LOG_ROWS_SQL + """
, marked AS (
  SELECT *, max(sec) OVER (ORDER BY received_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM log_rows
)
SELECT line_id, received_at, make_timestamp(sec * 1000000) AS ts, service, service_ip,
       make_timestamp((prev_max - 1) * 1000000) AS watermark
FROM marked
WHERE prev_max IS NOT NULL AND (CAST(floor(sec / 60.0) AS BIGINT) * 60 + 60) * 1000 - 1 <= (prev_max - 1) * 1000
"""

ERROR_RATE_SQL = LOG_ROWS_SQL + """
SELECT date_trunc('hour', make_timestamp(sec * 1000000)) AS hour_start, service, count(*) AS requests,
       count(*) FILTER (WHERE return_code <> '0') AS failed, (count(*) FILTER (WHERE return_code <> '0')) / count(*)
       AS error_rate
FROM log_rows GROUP BY 1, 2
"""

LATENCY_REPORT_SQL = """
WITH timed AS (
  SELECT date_trunc('hour', make_timestamp(CAST(f[2] AS BIGINT) * 1000000)) AS hour_start, f[3] AS service, f[5] AS method,
         CASE WHEN regexp_full_match(f[7], '[0-9]{1,18}') THEN CAST(f[7] AS BIGINT) END AS cost
  FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM log_lines)
  WHERE len(f) >= 6 AND regexp_full_match(f[2], '-?[0-9]{1,12}')
    AND CAST(f[2] AS BIGINT) BETWEEN -62135596800 AND 253402300799
)
SELECT hour_start, service, method, count(*) AS requests, count(cost) AS timed_requests, avg(cost) AS avg_cost_ms,
       quantile_disc(cost, 0.5) AS p50_cost_ms, quantile_disc(cost, 0.95) AS p95_cost_ms,
       quantile_disc(cost, 0.99) AS p99_cost_ms, max(cost) AS max_cost_ms
FROM timed GROUP BY ALL
"""

"""Shop order and browse events: parsing, per-user running analytics, joins and set operations.

A shop line is ``user_id,product_name,amount,epoch_ms``; ``stream`` says
whether it is an order or a browse. Arrival order is (received_at, seq).
Per-user running values use :mod:`eventlens.operators.running`, which keeps
a hot user's rows spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions import compute_once
from eventlens.functions.numbers import epoch_millis_in_range, finite_double_or_null, integer_or_null
from eventlens.functions.text import ascii_upper, split_keep_inner
from eventlens.operators.positions import global_positions
from eventlens.operators.running import (DEFAULT_CHUNK_SECONDS, Prefix, arrival_chunk, latest_before,
                                         prefix_aggregate, running_count)
from eventlens.sinks.tables import write_routes

if TYPE_CHECKING:
    import pyarrow as pa

EVENT_COLUMNS = ["seq", "received_at", "stream", "user_id", "product_name", "amount", "event_ms", "event_time"]
QUARANTINE_COLUMNS = ["seq", "received_at", "stream", "line", "reason"]


ARRIVAL = ["received_at", "seq"]


def parse_shop_lines(raw: DataFrame) -> DataFrame:
    """Parse every line; ``reason`` is NULL for a valid line."""
    f = F.col("_f")
    amount = finite_double_or_null(F.get(f, 2))
    ms = integer_or_null(F.get(f, 3))
    parsed = compute_once(raw.select("seq", "received_at", "stream", "line"), "_f", split_keep_inner("line", ","))
    return parsed.select(
        "seq", "received_at", "stream", "line",
        F.when(F.col("line").isNull() | (F.size(f) != 4), F.lit("field_count"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .when(ms.isNull() | ~epoch_millis_in_range(ms), F.lit("bad_time"))
        .alias("reason"),
        F.get(f, 0).alias("user_id"),
        F.get(f, 1).alias("product_name"),
        amount.alias("amount"),
        ms.alias("event_ms"),
        F.timestamp_millis(F.when(epoch_millis_in_range(ms), ms)).alias("event_time"),
    )


def shop_line_ingest(raw: DataFrame) -> DataFrame:
    """Typed order and browse events, one per valid line (re-sent lines included)."""
    return parse_shop_lines(raw).filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def shop_quarantine(raw: DataFrame) -> DataFrame:
    """Unparsable lines with a reason."""
    return parse_shop_lines(raw).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def write_shop_events(raw: DataFrame, orders_path: str, browses_path: str, quarantine_path: str) -> None:
    """Parse once; write order events, browse events and quarantined lines as three tables."""
    parsed = parse_shop_lines(raw).withColumn(
        "_route", F.when(F.col("reason").isNotNull(), "quarantine")
        .when(F.col("stream") == "order", "order").when(F.col("stream") == "browse", "browse")
        .otherwise("other"))
    write_routes(parsed, "_route", {"order": (orders_path, EVENT_COLUMNS),
                                    "browse": (browses_path, EVENT_COLUMNS),
                                    "quarantine": (quarantine_path, QUARANTINE_COLUMNS)})


def orders(events: DataFrame) -> DataFrame:
    return events.filter(F.col("stream") == "order")


def browses(events: DataFrame) -> DataFrame:
    return events.filter(F.col("stream") == "browse")


# ---------------------------------------------------------------- routing and projections

def route_invalid_products(events: DataFrame) -> DataFrame:
    """Orders with a route: 'invalid' when product_name is NULL or empty, else 'main'."""
    o = orders(events)
    route = F.when(F.col("product_name").isNull() | (F.col("product_name") == ""), "invalid").otherwise("main")
    return o.select("seq", "user_id", "product_name", "amount", "event_time", route.alias("route"))


def write_product_routes(events: DataFrame, main_path: str, invalid_path: str) -> None:
    """Write main and invalid orders to separate outputs."""
    cols = ["seq", "user_id", "product_name", "amount", "event_time"]
    write_routes(route_invalid_products(events), "route", {"main": (main_path, cols),
                                                            "invalid": (invalid_path, cols)})


def project_orders(events: DataFrame) -> DataFrame:
    """Row-wise arithmetic: doubled and squared amounts; user id with ASCII letters upper-cased."""
    return orders(events).select(
        "seq", (F.col("amount") * 2).alias("amount_doubled"), (F.col("amount") * F.col("amount")).alias(
            "amount_squared"), ascii_upper("user_id").alias("user_upper"))


def sum_count_by_product(events: DataFrame) -> DataFrame:
    """Per product name: order amount sum and count."""
    return orders(events).groupBy("product_name").agg(F.sum("amount").alias("amount_sum"),
                                                       F.count(F.lit(1)).alias("order_count"))


def group_by_first_char(events: DataFrame) -> DataFrame:
    """Per first code point of the product name (NULL for an empty name): orders and distinct names."""
    name = F.col("product_name")
    first = F.when(F.length(name) > 0, F.substring(name, 1, 1))
    return orders(events).groupBy(first.alias("first_char")).agg(
        F.count(F.lit(1)).alias("orders"), F.sort_array(F.collect_set("product_name")).alias("products"))


def sql_filtered_sum(events: DataFrame) -> DataFrame:
    """Per user: sum and count of order amounts above 100, written in SQL over a view."""
    spark = events.sparkSession
    orders(events).createOrReplaceTempView("shop_orders")
    return spark.sql(FILTERED_SUM_SQL)


FILTERED_SUM_SQL = """
SELECT user_id, SUM(amount) AS total_amount, COUNT(*) AS order_count
FROM shop_orders
WHERE amount > 100
GROUP BY user_id
"""


def filtered_sum_api(events: DataFrame) -> DataFrame:
    """The same result as :func:`sql_filtered_sum`, written with the DataFrame API."""
    return (orders(events).where(F.col("amount") > 100).groupBy("user_id")
            .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("order_count")))


def insert_filtered_sum(events: DataFrame, table: str) -> None:
    """Append the filtered sums to a named table with ``INSERT INTO``; the table must exist."""
    spark = events.sparkSession
    orders(events).createOrReplaceTempView("shop_orders")
    spark.sql(f"INSERT INTO {table} {FILTERED_SUM_SQL}")


def orders_over_100_sql(events: DataFrame) -> DataFrame:
    """Orders with amount above 100, filtered through a SQL view (works on streams too)."""
    spark = events.sparkSession
    orders(events).createOrReplaceTempView("shop_orders_feed")
    return spark.sql("SELECT seq, user_id, product_name, amount, event_time FROM shop_orders_feed "
                     "WHERE amount > 100")


def table_aggregate_top2(events: DataFrame) -> DataFrame:
    """Per user: the two largest positive amounts with rank 1 and 2 (ties fill both ranks).

    A ``row_number() <= 2`` filter lets Spark place a group limit before the
    shuffle, so each task sends at most two rows per user even for a hot user.
    """
    pos = orders(events).filter(F.col("amount") > 0)
    w = Window.partitionBy("user_id").orderBy(F.col("amount").desc(), F.col("seq"))
    return pos.select("user_id", "amount", F.row_number().over(w).alias("rank")).filter(
        F.col("rank") <= 2).select("user_id", F.col("rank").cast("int"), "amount")


def intersect_users(events: DataFrame) -> DataFrame:
    """Users who both browsed and ordered, each once."""
    return browses(events).select("user_id").intersect(orders(events).select("user_id"))


def subtract_browsed(events: DataFrame) -> DataFrame:
    """Orders whose (user, product) pair no browse has; NULL equals NULL; repeats kept."""
    b = browses(events).select(F.col("user_id").alias("bu"), F.col("product_name").alias("bp")).distinct()
    o = orders(events)
    cond = o["user_id"].eqNullSafe(b["bu"]) & o["product_name"].eqNullSafe(b["bp"])
    return o.join(b, cond, "left_anti").select("seq", "user_id", "product_name")


def user_hashes(events: DataFrame) -> DataFrame:
    """Distinct user ids with their 32-bit JVM string hash, through a registered SQL function."""
    from eventlens.functions.udfs import register_string_hash
    spark = events.sparkSession
    register_string_hash(spark)
    users = events.select("user_id").distinct()
    return users.select("user_id", F.call_function("string_hash32", F.col("user_id")).alias("user_hash"))


def cogroup_products(events: DataFrame) -> DataFrame:
    """Per user: browsed and ordered product names side by side, repeats kept, each list sorted."""
    tagged = events.filter(F.col("stream").isin("browse", "order")).select(
        "user_id", "stream", "product_name")
    grouped = tagged.groupBy("user_id").agg(
        F.collect_list(F.when(F.col("stream") == "browse", F.col("product_name"))).alias("b"),
        F.collect_list(F.when(F.col("stream") == "order", F.col("product_name"))).alias("o"))
    return grouped.select("user_id", F.sort_array("b").alias("browse_products"),
                          F.sort_array("o").alias("order_products"))


def ingest_counts(raw: DataFrame) -> DataFrame:
    """Rows seen per stream value, valid or not."""
    return raw.groupBy("stream").agg(F.count(F.lit(1)).alias("rows_seen"))


def sort_rows(events: DataFrame) -> DataFrame:
    """All orders by amount (largest first), then seq, numbered 1..n.

    The sort range-partitions the orders; positions come from per-partition
    counts, so no single task numbers every row.
    """
    o = orders(events).select("seq", "user_id", "amount")
    return global_positions(o, [F.col("amount").desc(), F.col("seq").asc()]).select(
        "position", "seq", "user_id", "amount")


def zip_rows(events: DataFrame) -> DataFrame:
    """Pair the i-th order by arrival with the i-th order by event time; in_place when they are the same."""
    o = orders(events).select("seq", "received_at", "event_time")
    by_arrival = global_positions(o, [F.col("received_at").asc(), F.col("seq").asc()]).select(
        "position", F.col("seq").alias("arrival_seq"))
    by_event = global_positions(o, [F.col("event_time").asc(), F.col("seq").asc()]).select(
        "position", F.col("seq").alias("event_order_seq"))
    return by_arrival.join(by_event, "position").select(
        "position", "arrival_seq", "event_order_seq",
        (F.col("arrival_seq") == F.col("event_order_seq")).alias("in_place"))


def order_lines(events: DataFrame) -> DataFrame:
    """Orders as text lines 'seq,user_id,product_name,amount,event_ms'."""
    o = orders(events)
    line = F.concat_ws(",", F.col("seq").cast("string"), "user_id", "product_name", F.col("amount").cast("string"),
                       F.col("event_ms").cast("string"))
    return o.select("seq", line.alias("line"))


# ---------------------------------------------------------------- per-user running values

def _chunked(df: DataFrame, keys: list[str], prefixes: list[Prefix], include_current: bool = True,
             chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    return prefix_aggregate(df, keys, ARRIVAL, prefixes, arrival_chunk("received_at", chunk_seconds),
                            include_current)


def _arrival_struct() -> Column:
    return F.struct(F.unix_micros("received_at").alias("r"), F.col("seq").alias("s"))


def running_sum(events: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """After each order, the user's total amount so far."""
    out = _chunked(orders(events), ["user_id"], [Prefix("running_total", "sum", F.col("amount"))],
                   chunk_seconds=chunk_seconds)
    return out.select("seq", "user_id", "amount", "running_total")


def running_average(events: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """After each order, the user's order count and mean amount so far."""
    out = _chunked(orders(events), ["user_id"],
                   [Prefix("_s", "sum", F.col("amount")), running_count("order_count")],
                   chunk_seconds=chunk_seconds)
    return out.select("seq", "user_id", "order_count", (F.col("_s") / F.col("order_count")).alias("running_avg"))


def _first_order() -> Prefix:
    """The user's first order in arrival order, as a struct (min over the arrival struct)."""
    return Prefix("_first", "min", F.struct(_arrival_struct().alias("a"), F.col("product_name").alias("p"),
                                            F.col("event_time").alias("t"), F.col("seq").alias("s")))


def running_reduce(events: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Running amount per user, keeping the first order's product; event time only on the first order."""
    out = _chunked(orders(events), ["user_id"], [Prefix("running_amount", "sum", F.col("amount")), _first_order()],
                   chunk_seconds=chunk_seconds)
    return out.select("seq", "user_id", F.col("_first.p").alias("product_name"), "running_amount",
                      F.when(F.col("_first.s") == F.col("seq"), F.col("event_time")).alias("event_time"))


def running_max_by(events: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """After each order, the user's order with the largest amount so far (earliest arrival on ties)."""
    best = F.struct(F.col("amount").alias("m"), (-F.unix_micros("received_at")).alias("r"),
                    (-F.col("seq")).alias("s"), F.col("product_name").alias("p"), F.col("event_time").alias("t"))
    out = _chunked(orders(events), ["user_id"], [Prefix("_best", "max", best)], chunk_seconds=chunk_seconds)
    return out.select("seq", "user_id", (-F.col("_best.s")).alias("max_seq"), F.col("_best.p").alias("max_product"),
                      F.col("_best.m").alias("max_amount"), F.col("_best.t").alias("max_time"))


def running_field_extreme(events: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Running maximum amount; product and event time frozen at the user's first order."""
    out = _chunked(orders(events), ["user_id"], [Prefix("_max", "max", F.col("amount")), _first_order()],
                   chunk_seconds=chunk_seconds)
    return out.select("seq", "user_id", F.col("_first.p").alias("product_name"),
                      F.col("_first.t").alias("event_time"), F.col("_max").alias("amount"))


def amount_jump_alert(events: DataFrame, threshold: float = 500.0,
                      chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Orders whose amount differs from the user's previous order amount (0 at first) by more than ``threshold``."""
    prev = latest_before("_prev", _arrival_struct(), F.col("amount"))
    out = _chunked(orders(events), ["user_id"], [prev], include_current=False, chunk_seconds=chunk_seconds)
    previous = F.coalesce(F.col("_prev.v"), F.lit(0.0))
    return out.filter(F.abs(F.col("amount") - previous) > threshold).select(
        "seq", "user_id", F.col("amount").alias("current_amount"), previous.alias("previous_amount"))


def last_large_amount_ttl(events: DataFrame, large: float = 1000.0, ttl_seconds: float = 5.0,
                          chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """For each order: the user's stored large amount if still alive, else NULL; then store a large amount.

    Every order reads the state and so refreshes its last-access time; the
    state expires when two consecutive orders of the user are ``ttl_seconds``
    or more apart. So the emitted value is the latest large amount before
    this order that no expiry gap separates from it: the latest large row
    before, and the latest gap up to now, are both running maxima.
    """
    o = orders(events)
    pos = _arrival_struct()
    # One scan over earlier rows: the previous arrival time and the latest large amount.
    prev_arrival = latest_before("_pa", pos, F.col("received_at"))
    last_large = latest_before("_ll", pos, F.col("amount"), when=F.col("amount") > large)
    before = _chunked(o, ["user_id"], [prev_arrival, last_large], include_current=False,
                      chunk_seconds=chunk_seconds)
    gap = F.unix_micros("received_at") - F.unix_micros(F.col("_pa.v"))
    expired_here = F.col("_pa").isNotNull() & (gap >= int(ttl_seconds * 1_000_000))
    staged = before.withColumn("_expired", expired_here).drop("_pa")
    # A second scan up to and including this row: the latest expiry.
    last_reset = latest_before("_lr", pos, F.lit(True), when=F.col("_expired"))
    upto = _chunked(staged, ["user_id"], [last_reset], include_current=True, chunk_seconds=chunk_seconds)
    alive = F.col("_ll").isNotNull() & (F.col("_lr").isNull() | (F.col("_ll.o") >= F.col("_lr.o")))
    return upto.select("seq", "user_id", "amount", F.when(alive, F.col("_ll.v")).alias("last_large_amount"))


def aggregate_changelog(events: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Change log of a running order count per product: +I 1, then (-U n-1, +U n) per later order."""
    counted = _chunked(orders(events), ["product_name"], [running_count("_n")], chunk_seconds=chunk_seconds)
    first = counted.filter(F.col("_n") == 1).select(
        "seq", F.lit(1).alias("step"), "product_name", F.lit("+I").alias("row_kind"), F.col("_n").alias("order_count"))
    later = counted.filter(F.col("_n") > 1)
    retract = later.select("seq", F.lit(1).alias("step"), "product_name", F.lit("-U").alias("row_kind"),
                           (F.col("_n") - 1).alias("order_count"))
    update = later.select("seq", F.lit(2).alias("step"), "product_name", F.lit("+U").alias("row_kind"),
                          F.col("_n").alias("order_count"))
    return first.unionByName(retract).unionByName(update).select(
        "seq", F.col("step").cast("int"), "product_name", "row_kind", F.col("order_count").cast("bigint"))


def window_count_tumbling(events: DataFrame, size: int = 5, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Each user's orders cut into consecutive full groups of ``size`` in arrival order."""
    numbered = _chunked(orders(events), ["user_id"], [running_count("_n")], chunk_seconds=chunk_seconds)
    g = F.floor((F.col("_n") - 1) / size).cast("bigint") + 1
    grouped = numbered.groupBy("user_id", g.alias("group_no")).agg(
        F.count(F.lit(1)).alias("_c"), F.min(F.struct("_n", "seq")).alias("_first"),
        F.max(F.struct("_n", "seq")).alias("_last"), F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"))
    return grouped.filter(F.col("_c") == size).select(
        "user_id", "group_no", F.col("_first.seq").alias("first_seq"), F.col("_last.seq").alias("last_seq"),
        "total_amount", "max_amount")


def window_count_sliding(events: DataFrame, size: int = 5, slide: int = 2,
                         chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """On every ``slide``-th order of a user, that user's last ``size`` orders (fewer at the start).

    Each order is copied to the triggers whose window holds it (at most
    ceil(size / slide) of them) and grouped by trigger, so no window frame
    crosses task boundaries.
    """
    numbered = _chunked(orders(events), ["user_id"], [running_count("_n")], chunk_seconds=chunk_seconds)
    n = F.col("_n")
    # Triggers t with t % slide == 0 and n <= t <= n + size - 1.
    first_trigger = F.ceil(n / slide).cast("bigint") * slide
    triggers = F.sequence(first_trigger, n + (size - 1), F.lit(slide).cast("bigint"))
    copies = numbered.select("user_id", "seq", "amount", "_n",
                             F.explode(F.when(first_trigger <= n + (size - 1), triggers)
                                       .otherwise(F.array().cast("array<bigint>"))).alias("_t"))
    grouped = copies.groupBy("user_id", "_t").agg(
        F.sort_array(F.collect_list(F.struct("_n", "seq", "amount"))).alias("_m"),
        F.max(F.when(F.col("_n") == F.col("_t"), F.col("seq"))).alias("trigger_seq"))
    # A trigger exists only once its own order has arrived.
    return grouped.filter(F.col("trigger_seq").isNotNull()).select(
        "user_id", "trigger_seq", F.size("_m").cast("int").alias("window_size"),
        F.transform("_m", lambda x: x["seq"]).alias("seqs"),
        F.transform("_m", lambda x: x["amount"]).alias("amounts"),
        F.aggregate(F.transform("_m", lambda x: x["amount"]), F.lit(0.0), lambda a, b: a + b).alias("total_amount"))


# ---------------------------------------------------------------- folds that keep per-user lists and maps

def _sorted_runs(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Hash-partition by ``keys`` and sort each partition by keys then ``order``.

    A Python function mapped over the partitions then sees each key's rows
    together and in order, in one call per partition rather than one per key.
    """
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def running_top_n(events: DataFrame, n: int = 3, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """After each order, the user's ``n`` largest amounts so far, descending, repeats kept.

    Per (user, chunk) the chunk's own top n is aggregated in the JVM; a fold
    over each user's short list of chunk summaries gives the top n carried
    into every chunk; a fold over each chunk's rows, in arrival order, starts
    from that carried state. Rows are only ever grouped by (user, chunk), so a
    hot user's rows spread over many tasks, and each task makes one Python
    call for all its chunks.
    """
    import heapq

    import pandas as pd

    o = orders(events).select("seq", "user_id", "received_at", "amount",
                              arrival_chunk("received_at", chunk_seconds).alias("_chunk"))
    summaries = o.groupBy("user_id", "_chunk").agg(
        F.slice(F.sort_array(F.collect_list("amount"), asc=False), 1, n).alias("top"))

    def carry(batches):
        user, running = object(), []
        for pdf in batches:
            carried = []
            for u, top in zip(pdf["user_id"], pdf["top"]):
                if u != user:
                    user, running = u, []
                carried.append(list(running))
                running = heapq.nlargest(n, running + list(top))
            yield pd.DataFrame({"user_id": pdf["user_id"], "_chunk": pdf["_chunk"], "carried": carried})

    carried = _sorted_runs(summaries, ["user_id"], ["_chunk"]).mapInPandas(
        carry, "user_id string, _chunk bigint, carried array<double>")
    rows = o.join(carried, ["user_id", "_chunk"], "left")

    def fold(batches):
        key, running = None, []
        for pdf in batches:
            out = []
            for u, c, start, amount in zip(pdf["user_id"], pdf["_chunk"], pdf["carried"], pdf["amount"]):
                if (u, c) != key:
                    key = (u, c)
                    running = sorted(list(start) if start is not None else [], reverse=True)
                running = heapq.nlargest(n, running + [amount])
                out.append(list(running))
            yield pd.DataFrame({"seq": pdf["seq"], "user_id": pdf["user_id"], "top_amounts": out})

    return _sorted_runs(rows, ["user_id", "_chunk"], ["received_at", "seq"]).mapInPandas(
        fold, "seq bigint, user_id string, top_amounts array<double>")


def fold_counts(batches: Iterable[pa.RecordBatch], most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The growing map of product counts after each order, for rows sorted by ``user_id``, ``_chunk`` and arrival.

    Rows with ``carried`` set count from there on; only rows without it are orders and come out. A user's map grows with
    the products ordered, so a batch ends at ``most_bytes`` of maps, however many orders that is.
    """
    import pyarrow as pa

    def packed() -> pa.RecordBatch:
        maps = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names, pa.string()), pa.array(values, pa.int64()))
        return pa.record_batch([pa.array(seqs, pa.int64()), pa.array(users, pa.string()), maps],
                               names=["seq", "user_id", "product_counts"])

    key, counts, width = None, {}, 0
    seqs, users, ends, names, values, held = [], [], [0], [], [], 0
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("user_id", "_chunk", "seq", "product_name", "carried"))
        for user, chunk, seq, name, carried in zip(*columns):
            if (user, chunk) != key:
                key, counts, width = (user, chunk), {}, 0
            if name not in counts:
                width += 16 + len((name or "").encode())
            counts[name] = counts.get(name, 0) + (1 if carried is None else carried)
            if carried is not None:
                continue
            seqs.append(seq)
            users.append(user)
            names.extend(counts)
            values.extend(counts.values())
            ends.append(len(names))
            held += width
            if held >= most_bytes:
                yield packed()
                seqs, users, ends, names, values, held = [], [], [0], [], [], 0
    if seqs:
        yield packed()


def _carried_counts(batches: Iterable[pa.RecordBatch], most_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """For each chunk of a user the counts of all earlier chunks, one row per product, from counts sorted by chunk."""
    import pyarrow as pa

    def packed() -> pa.RecordBatch:
        return pa.record_batch([pa.array(users, pa.string()), pa.array(chunks, pa.int64()), pa.array(names, pa.string()),
                                pa.array(values, pa.int64())], names=["user_id", "_chunk", "product_name", "carried"])

    key, totals = None, {}
    users, chunks, names, values = [], [], [], []
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("user_id", "_chunk", "product_name", "c"))
        for user, chunk, name, count in zip(*columns):
            if (user, chunk) != key:
                if key is None or user != key[0]:
                    totals = {}
                key = (user, chunk)
                users.extend([user] * len(totals))
                chunks.extend([chunk] * len(totals))
                names.extend(totals)
                values.extend(totals.values())
                if len(users) >= most_rows:
                    yield packed()
                    users, chunks, names, values = [], [], [], []
            totals[name] = totals.get(name, 0) + count
    if users:
        yield packed()


def running_histogram(events: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """After each order, how many times the user has ordered each product so far.

    Counts per (user, chunk, product) are aggregated map-side; a fold over
    each user's counts gives those carried into each chunk, which stand as
    rows before the chunk's orders; a fold over each chunk's rows emits the
    growing map. As for :func:`running_top_n`, rows are grouped by (user,
    chunk) only. Both folds hold one user's map and one small batch.
    """
    o = orders(events).select("user_id", arrival_chunk("received_at", chunk_seconds).alias("_chunk"), "product_name",
                              "received_at", "seq", F.lit(None).cast("bigint").alias("carried"))
    counts = o.groupBy("user_id", "_chunk", "product_name").agg(F.count(F.lit(1)).alias("c"))
    carried = _sorted_runs(counts, ["user_id"], ["_chunk"]).mapInArrow(
        _carried_counts, "user_id string, _chunk bigint, product_name string, carried bigint")
    # Carried rows have no arrival time, and NULL sorts first.
    rows = o.unionByName(carried, allowMissingColumns=True)
    return _sorted_runs(rows, ["user_id", "_chunk"], ["received_at", "seq"]).drop("received_at").mapInArrow(
        fold_counts, "seq bigint, user_id string, product_counts map<string,bigint>")


# ---------------------------------------------------------------- per-task mapper

def amount_cents(events: DataFrame) -> DataFrame:
    """Orders with their amount in integer cents (half away from zero), via a per-task mapper.

    ``mapInPandas`` runs one Python function per task: the resource is set
    up before the first batch and released after the last, also on failure.
    """
    import numpy as np
    import pandas as pd

    def per_task(batches):
        resource = {"opened": True}
        try:
            for pdf in batches:
                scaled = pdf["amount"].to_numpy(dtype="float64") * 100.0
                whole = np.trunc(np.abs(scaled))
                cents = np.sign(scaled) * (whole + (np.abs(scaled) - whole >= 0.5))
                yield pd.DataFrame({"seq": pdf["seq"], "user_id": pdf["user_id"],
                                    "amount_cents": cents.astype("int64")})
        finally:
            resource.clear()

    return orders(events).select("seq", "user_id", "amount").mapInPandas(
        per_task, "seq bigint, user_id string, amount_cents bigint")


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

# Valid shop events parsed in DuckDB SQL over a view named shop_lines.
SHOP_ROWS_CTE = """
split_lines AS (
  SELECT seq, timezone('UTC', received_at) AS received_at, stream,
         CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN ['']
              WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM shop_lines
), shop_rows AS (
  SELECT seq, received_at, stream, f[1] AS user_id, f[2] AS product_name,
         TRY_CAST(trim(f[3]) AS DOUBLE) AS amount, TRY_CAST(f[4] AS BIGINT) AS event_ms,
         make_timestamp(TRY_CAST(f[4] AS BIGINT) * 1000) AS event_time
  FROM split_lines
  WHERE len(f) = 4 AND regexp_full_match(f[3], ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *')
    AND regexp_full_match(f[4], '-?[0-9]+')
    AND TRY_CAST(f[4] AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
), shop_orders AS (
  SELECT * FROM shop_rows WHERE stream = 'order'
), shop_browses AS (
  SELECT * FROM shop_rows WHERE stream = 'browse'
)
"""
SHOP_ROWS_SQL = "WITH " + SHOP_ROWS_CTE


SHOP_LINE_INGEST_SQL = SHOP_ROWS_SQL + """
SELECT seq, received_at, stream, user_id, product_name, amount, event_ms, event_time FROM shop_rows
"""

RUNNING_SUM_SQL = SHOP_ROWS_SQL + """
SELECT seq, user_id, amount,
       sum(amount) OVER (PARTITION BY user_id ORDER BY received_at, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM shop_orders
"""

AMOUNT_JUMP_ALERT_SQL = SHOP_ROWS_SQL + """
SELECT seq, user_id, current_amount, previous_amount FROM (
  SELECT seq, user_id, amount AS current_amount,
         lag(amount, 1, 0) OVER (PARTITION BY user_id ORDER BY received_at, seq) AS previous_amount
  FROM shop_orders)
WHERE abs(current_amount - previous_amount) > 500
"""

ROUTE_INVALID_PRODUCTS_SQL = SHOP_ROWS_SQL + """
SELECT seq, user_id, product_name, amount, event_time,
       CASE WHEN product_name IS NULL OR product_name = '' THEN 'invalid' ELSE 'main' END AS route
FROM shop_orders
"""

PROJECT_ORDERS_SQL = SHOP_ROWS_SQL + """
SELECT seq, amount * 2 AS amount_doubled, amount * amount AS amount_squared,
       translate(user_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS user_upper
FROM shop_orders
"""

SUM_COUNT_BY_PRODUCT_SQL = SHOP_ROWS_SQL + """
SELECT product_name, sum(amount) AS amount_sum, count(*) AS order_count FROM shop_orders GROUP BY product_name
"""

GROUP_BY_FIRST_CHAR_SQL = SHOP_ROWS_SQL + """
SELECT CASE WHEN length(product_name) > 0 THEN substring(product_name, 1, 1) END AS first_char,
       count(*) AS orders, list_sort(list_distinct(list(product_name))) AS products
FROM shop_orders GROUP BY 1
"""

FILTERED_SUM_REFERENCE_SQL = SHOP_ROWS_SQL + """
SELECT user_id, sum(amount) AS total_amount, count(*) AS order_count
FROM shop_orders WHERE amount > 100 GROUP BY user_id
"""

ORDERS_OVER_100_SQL = SHOP_ROWS_SQL + """
SELECT seq, user_id, product_name, amount, event_time FROM shop_orders WHERE amount > 100
"""

TOP2_SQL = SHOP_ROWS_SQL + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, amount FROM (
  SELECT user_id, amount, row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, seq) AS rank
  FROM shop_orders WHERE amount > 0)
WHERE rank <= 2
"""

INTERSECT_USERS_SQL = SHOP_ROWS_SQL + """
SELECT user_id FROM shop_browses INTERSECT SELECT user_id FROM shop_orders
"""

SUBTRACT_BROWSED_SQL = SHOP_ROWS_SQL + """
SELECT o.seq, o.user_id, o.product_name FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_browses b
                  WHERE b.user_id IS NOT DISTINCT FROM o.user_id
                    AND b.product_name IS NOT DISTINCT FROM o.product_name)
"""

USER_HASH_SQL = SHOP_ROWS_SQL + """
, units AS (
  SELECT DISTINCT user_id FROM shop_rows
), hashed AS (
  SELECT user_id,
         list_reduce([0::BIGINT] || flatten(list_transform(string_split(user_id, ''), lambda c:
             CASE WHEN unicode(c) > 65535
                  THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                  ELSE [unicode(c)] END)),
             lambda acc, u: (acc * 31 + u) % 4294967296) AS h
  FROM units
)
SELECT user_id, CAST(CASE WHEN user_id = '' THEN 0 WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER)
       AS user_hash
FROM hashed
"""

COGROUP_SQL = SHOP_ROWS_SQL + """
SELECT user_id,
       list_sort(coalesce(list(product_name) FILTER (WHERE stream = 'browse'), [])) AS browse_products,
       list_sort(coalesce(list(product_name) FILTER (WHERE stream = 'order'), [])) AS order_products
FROM shop_rows WHERE stream IN ('browse', 'order') GROUP BY user_id
"""

INGEST_COUNTS_SQL = """
SELECT stream, count(*) AS rows_seen FROM shop_lines GROUP BY stream
"""

RUNNING_AVERAGE_SQL = SHOP_ROWS_SQL + """
SELECT seq, user_id,
       count(*) OVER w AS order_count, avg(amount) OVER w AS running_avg
FROM shop_orders
WINDOW w AS (PARTITION BY user_id ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_REDUCE_SQL = SHOP_ROWS_SQL + """
SELECT seq, user_id, first_value(product_name) OVER w AS product_name, sum(amount) OVER w AS running_amount,
       CASE WHEN row_number() OVER w = 1 THEN event_time END AS event_time
FROM shop_orders
WINDOW w AS (PARTITION BY user_id ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MAX_BY_SQL = SHOP_ROWS_SQL + """
SELECT a.seq, a.user_id, b.seq AS max_seq, b.product_name AS max_product, b.amount AS max_amount,
       b.event_time AS max_time
FROM shop_orders a JOIN shop_orders b
  ON a.user_id = b.user_id
 AND (b.received_at < a.received_at OR (b.received_at = a.received_at AND b.seq <= a.seq))
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY b.amount DESC, b.received_at, b.seq) = 1
"""

RUNNING_FIELD_EXTREME_SQL = SHOP_ROWS_SQL + """
SELECT seq, user_id, first_value(product_name) OVER w AS product_name, first_value(event_time) OVER w AS event_time,
       max(amount) OVER w AS amount
FROM shop_orders
WINDOW w AS (PARTITION BY user_id ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LAST_LARGE_AMOUNT_TTL_SQL = SHOP_ROWS_SQL + """
, gaps AS (
  SELECT *, CASE WHEN lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at, seq) IS NULL THEN 0
                 WHEN received_at - lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at, seq)
                      >= INTERVAL 5 SECOND THEN 1 ELSE 0 END AS expired
  FROM shop_orders
), sessions AS (
  SELECT *, sum(expired) OVER (PARTITION BY user_id ORDER BY received_at, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps
)
SELECT seq, user_id, amount,
       last_value(CASE WHEN amount > 1000 THEN amount END IGNORE NULLS) OVER (
         PARTITION BY user_id, session ORDER BY received_at, seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_large_amount
FROM sessions
"""

AGGREGATE_CHANGELOG_SQL = SHOP_ROWS_SQL + """
, counted AS (
  SELECT seq, product_name, row_number() OVER (PARTITION BY product_name ORDER BY received_at, seq) AS n
  FROM shop_orders
)
SELECT seq, 1 AS step, product_name, '+I' AS row_kind, n AS order_count FROM counted WHERE n = 1
UNION ALL
SELECT seq, 1, product_name, '-U', n - 1 FROM counted WHERE n > 1
UNION ALL
SELECT seq, 2, product_name, '+U', n FROM counted WHERE n > 1
"""

WINDOW_COUNT_TUMBLING_SQL = SHOP_ROWS_SQL + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at, seq) AS n FROM shop_orders
)
SELECT user_id, (n - 1) // 5 + 1 AS group_no, arg_min(seq, n) AS first_seq, arg_max(seq, n) AS last_seq,
       sum(amount) AS total_amount, max(amount) AS max_amount
FROM numbered GROUP BY user_id, (n - 1) // 5 + 1 HAVING count(*) = 5
"""

WINDOW_COUNT_SLIDING_SQL = SHOP_ROWS_SQL + """
, numbered AS (
  SELECT seq, user_id, amount,
         row_number() OVER w AS n,
         list(seq) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS seqs,
         list(amount) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS amounts
  FROM shop_orders
  WINDOW w AS (PARTITION BY user_id ORDER BY received_at, seq)
)
SELECT user_id, seq AS trigger_seq, CAST(len(seqs) AS INTEGER) AS window_size, seqs, amounts,
       list_sum(amounts) AS total_amount
FROM numbered WHERE n % 2 = 0
"""

RUNNING_TOP_N_SQL = SHOP_ROWS_SQL + """
SELECT seq, user_id,
       list_slice(list_reverse_sort(list(amount) OVER (PARTITION BY user_id ORDER BY received_at, seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), 1, 3) AS top_amounts
FROM shop_orders
"""

RUNNING_HISTOGRAM_SQL = SHOP_ROWS_SQL + """
SELECT seq, user_id,
       histogram(product_name) OVER (PARTITION BY user_id ORDER BY received_at, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS product_counts
FROM shop_orders
"""

AMOUNT_CENTS_SQL = SHOP_ROWS_SQL + """
SELECT seq, user_id, CAST(round(amount * 100) AS BIGINT) AS amount_cents FROM shop_orders
"""

SORT_ROWS_SQL = SHOP_ROWS_SQL + """
SELECT row_number() OVER (ORDER BY amount DESC, seq) AS position, seq, user_id, amount FROM shop_orders
"""

ZIP_ROWS_SQL = SHOP_ROWS_SQL + """
, a AS (SELECT row_number() OVER (ORDER BY received_at, seq) AS position, seq FROM shop_orders),
  b AS (SELECT row_number() OVER (ORDER BY event_time, seq) AS position, seq FROM shop_orders)
SELECT a.position, a.seq AS arrival_seq, b.seq AS event_order_seq, a.seq = b.seq AS in_place
FROM a JOIN b USING (position)
"""

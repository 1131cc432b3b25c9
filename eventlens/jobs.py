"""Runnable jobs: each reads the raw tables of a data folder and returns its result DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds one Parquet
table per raw input (``log_lines.parquet``, ``txn_json.parquet``, ...). The
work itself lives in :mod:`eventlens.plans`; these wrappers only bind inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans import activity, catalog, timers, deposits, joins, logs, profiles, shop, text, transactions, user_products, visits, windows
from eventlens.session import last_key_wins, use_utc
from eventlens.sources.tables import read_table


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return logs.log_ingest(read_table(spark, folder, "log_lines"))


def _txns(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    last_key_wins(spark)
    return transactions.txn_ingest(read_table(spark, folder, "txn_json"))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return shop.shop_line_ingest(read_table(spark, folder, "shop_lines"))


# ---------------------------------------------------------------- service logs

def log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _logs(spark, folder)


def log_peak_rate(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_peak_rate(_logs(spark, folder))


def log_peak_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final rows of the continuous peak-rate job (see :mod:`eventlens.streaming.log_peak`), computed in batch."""
    return logs.log_peak_stream_result(_logs(spark, folder))


def log_peak_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_peak_drilldown(_logs(spark, folder))


def log_peak_minutes_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_peak_minutes_top_k(_logs(spark, folder))


def log_distinct_requests_approx(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_distinct_requests_approx(_logs(spark, folder))


def log_service_ip_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_service_ip_inventory(_logs(spark, folder))


def log_salted_preaggregate(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_salted_preaggregate(_logs(spark, folder))


def merge_maps(spark: SparkSession, folder: str) -> DataFrame:
    return logs.merge_maps(logs.log_peak_rate(_logs(spark, folder)))


def log_peak_stream_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    return logs.late_lines(_logs(spark, folder))


def log_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    return logs.error_rate(_logs(spark, folder))


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    return logs.failed_order_calls(_logs(spark, folder))


# ---------------------------------------------------------------- transactions

def txn_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _txns(spark, folder)


def txn_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.txn_window_summary(_txns(spark, folder))


def txn_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final rows of the continuous summary job (see :mod:`eventlens.streaming.txn_summary`), computed in batch."""
    return transactions.txn_summary_stream_result(_txns(spark, folder))


def txn_away_from_home(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.txn_away_from_home(_txns(spark, folder))


def txn_balance_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.txn_balance_breaks(transactions.txn_dedup(_txns(spark, folder)))


def txn_frequent_activity(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.txn_frequent_activity(transactions.txn_window_summary(_txns(spark, folder)))


def txn_weekday_shards(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.txn_weekday_shard_rows(_txns(spark, folder))


def txn_timeseries_export(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.txn_timeseries_points(_txns(spark, folder))


def txn_json_export(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.txn_json_lines(_txns(spark, folder))


def txn_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.txn_dedup(_txns(spark, folder))


def txn_amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.txn_amount_quantiles(_txns(spark, folder))


def txn_daily_user_balance(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.txn_daily_user_balance(transactions.txn_dedup(_txns(spark, folder)))


def sequence_ids(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.txn_sequence_ids(_txns(spark, folder))


def reduce_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.reduce_by_key(_txns(spark, folder))


def global_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.global_aggregate(_txns(spark, folder))


def split_by_predicate(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.split_by_cents(_txns(spark, folder))


def redistribute(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.user_buckets(_txns(spark, folder))


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.partition_profile(_txns(spark, folder))


def two_level_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.two_level_aggregate(_txns(spark, folder))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.sample_rows(_txns(spark, folder))


def take_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.take_smallest(_txns(spark, folder))


# ---------------------------------------------------------------- shop events

def shop_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder)


def route_invalid_products(spark: SparkSession, folder: str) -> DataFrame:
    return shop.route_invalid_products(_events(spark, folder))


def project(spark: SparkSession, folder: str) -> DataFrame:
    return shop.project_orders(_events(spark, folder))


def sum_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return shop.sum_count_by_product(_events(spark, folder))


def group_collect(spark: SparkSession, folder: str) -> DataFrame:
    return shop.group_by_first_char(_events(spark, folder))


def sql_filtered_sum(spark: SparkSession, folder: str) -> DataFrame:
    return shop.sql_filtered_sum(_events(spark, folder))


def sql_over_stream(spark: SparkSession, folder: str) -> DataFrame:
    return shop.orders_over_100_sql(_events(spark, folder))


def table_aggregate_top2(spark: SparkSession, folder: str) -> DataFrame:
    return shop.table_aggregate_top2(_events(spark, folder))


def intersect_rows(spark: SparkSession, folder: str) -> DataFrame:
    return shop.intersect_users(_events(spark, folder))


def subtract_rows(spark: SparkSession, folder: str) -> DataFrame:
    return shop.subtract_browsed(_events(spark, folder))


def union_mapped(spark: SparkSession, folder: str) -> DataFrame:
    return activity.union_mapped(_txns(spark, folder), _events(spark, folder))


def udf_scalar(spark: SparkSession, folder: str) -> DataFrame:
    return shop.user_hashes(_events(spark, folder))


def cogroup(spark: SparkSession, folder: str) -> DataFrame:
    return shop.cogroup_products(_events(spark, folder))


def ingest_counter(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return shop.ingest_counts(read_table(spark, folder, "shop_lines"))


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    return shop.running_sum(_events(spark, folder))


def running_average(spark: SparkSession, folder: str) -> DataFrame:
    return shop.running_average(_events(spark, folder))


def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    return shop.running_reduce(_events(spark, folder))


def running_max_by(spark: SparkSession, folder: str) -> DataFrame:
    return shop.running_max_by(_events(spark, folder))


def running_field_extreme(spark: SparkSession, folder: str) -> DataFrame:
    return shop.running_field_extreme(_events(spark, folder))


def amount_jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    return shop.amount_jump_alert(_events(spark, folder))


def last_large_amount_ttl(spark: SparkSession, folder: str) -> DataFrame:
    return shop.last_large_amount_ttl(_events(spark, folder))


def aggregate_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return shop.aggregate_changelog(_events(spark, folder))


def window_count_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    return shop.window_count_tumbling(_events(spark, folder))


def window_count_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return shop.window_count_sliding(_events(spark, folder))


def running_top_n(spark: SparkSession, folder: str) -> DataFrame:
    return shop.running_top_n(_events(spark, folder))


def running_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return shop.running_histogram(_events(spark, folder))


def map_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return shop.amount_cents(_events(spark, folder))


# ---------------------------------------------------------------- windows and late data

def window_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_late_rows(_events(spark, folder))


def window_allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_allowed_lateness(_events(spark, folder))


def window_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_event_time(_events(spark, folder))


def window_out_of_order(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_out_of_order(_events(spark, folder))


def window_contents(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_contents(_events(spark, folder))


def window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_sliding(_events(spark, folder))


def window_session(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_session(_events(spark, folder))


def window_session_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_session_dynamic(_events(spark, folder))


def window_unkeyed(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_unkeyed(_events(spark, folder))


def window_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_processing_time(_events(spark, folder))


# ---------------------------------------------------------------- joins

def join_streams(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_streams(_events(spark, folder))


def join_window(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_window(_events(spark, folder))


def join_interval(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_interval(_events(spark, folder))


def join_interval_late(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_interval_late(_events(spark, folder))


def join_dynamic_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_dynamic_threshold(_events(spark, folder), read_table(spark, folder, "threshold_rules"))


def browse_to_order_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return joins.browse_to_order_conversion(_events(spark, folder))


# ---------------------------------------------------------------- catalogue and orders

def join_inner_left(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return catalog.join_inner_left(read_table(spark, folder, "product"), read_table(spark, folder, "category"))


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return catalog.union_products(read_table(spark, folder, "product"), read_table(spark, folder, "product_changes"))


def product_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return catalog.product_apply_changes(read_table(spark, folder, "product"),
                                         read_table(spark, folder, "product_changes"))


def order_allocation(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return catalog.order_allocation(read_table(spark, folder, "order_requests"), read_table(spark, folder, "product"))


def udaf_weighted_average(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.weighted_average_price(order_allocation(spark, folder))


# ---------------------------------------------------------------- profiles

def user_profile_sync(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return profiles.user_profile_sync(read_table(spark, folder, "user_profiles"))


def user_profile_latest(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return profiles.user_profile_latest(read_table(spark, folder, "user_profiles"))


def time_normalize(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return profiles.time_normalize(read_table(spark, folder, "user_profiles"))


# ---------------------------------------------------------------- user products

def user_product_nest(spark: SparkSession, folder: str) -> DataFrame:
    return user_products.user_product_nest(read_table(spark, folder, "user_product_rows"))


def nested_list_project(spark: SparkSession, folder: str) -> DataFrame:
    return user_products.nested_list_project(read_table(spark, folder, "user_product_rows"))


def key_list(spark: SparkSession, folder: str) -> DataFrame:
    return user_products.key_list(read_table(spark, folder, "user_product_rows"))


# ---------------------------------------------------------------- deposits

def deposit_batch_validate(spark: SparkSession, folder: str) -> DataFrame:
    return deposits.deposit_batch_validate(read_table(spark, folder, "deposit_batches"))


def flat_map(spark: SparkSession, folder: str) -> DataFrame:
    return deposits.flatten_deposits(read_table(spark, folder, "deposit_batches"))


# ---------------------------------------------------------------- text files

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "text_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count(_lines(spark, folder))


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final counts of the running word count (see :mod:`eventlens.streaming.counts`): those of the batch count."""
    return text.word_count(_lines(spark, folder))


def word_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_top_k(_lines(spark, folder))


def word_count_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count_bucketed(_lines(spark, folder))


def word_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_heavy_hitters(_lines(spark, folder))


def udtf_split_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.split_words(_lines(spark, folder))


def access_log_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return text.access_log_hourly(_lines(spark, folder))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return text.distinct_lines(_lines(spark, folder))


# ---------------------------------------------------------------- positions, JSON, backfill, files

def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    return shop.sort_rows(_events(spark, folder))


def zip_rows(spark: SparkSession, folder: str) -> DataFrame:
    return shop.zip_rows(_events(spark, folder))


def json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    last_key_wins(spark)
    return transactions.json_ingest(read_table(spark, folder, "txn_json"))


BACKFILL_START, BACKFILL_END = "20260303", "20260306"


def date_range_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each day of 2026-03-03..2026-03-06 would load; :func:`transactions.backfill_date_range` writes them."""
    return transactions.date_range_report(_txns(spark, folder), BACKFILL_START, BACKFILL_END)


def sink_files(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines written twice to one folder and read back (one copy remains).

    The folder is made under the session's checkpoint folder.
    """
    import os
    import uuid

    from eventlens.session import ensure_checkpoint_dir
    from eventlens.sinks.files import read_lines, write_lines

    lines = shop.order_lines(_events(spark, folder))
    target = os.path.join(ensure_checkpoint_dir(spark), f"order-lines-{uuid.uuid4().hex}")
    write_lines(lines, target)
    write_lines(lines, target)
    back = read_lines(spark, target)
    return back.select(F.split("line", ",").getItem(0).cast("bigint").alias("seq"), "line")


def sink_print(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled text that :func:`eventlens.sinks.console.print_rows` prints for each order."""
    from eventlens.sinks.console import labelled
    return labelled(shop.orders(_events(spark, folder)).select("seq", "user_id", "product_name", "amount"), "order")


def sink_foreach(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts (task, rows sent) of handing every order to a client opened once per task."""
    from eventlens.sinks.foreach import DryRunClient, send_partitions
    return send_partitions(shop.orders(_events(spark, folder)), DryRunClient)


def keyed_deadline(spark: SparkSession, folder: str) -> DataFrame:
    return timers.keyed_deadline(_events(spark, folder))


def window_idle_flush(spark: SparkSession, folder: str) -> DataFrame:
    return timers.window_idle_flush(_events(spark, folder))


# ---------------------------------------------------------------- reports

def log_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return logs.log_latency_report(read_table(spark, folder, "log_lines"))


def deposit_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return deposits.deposit_ledger(read_table(spark, folder, "deposit_batches"))


def visit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Final rows of the visit stream (see :func:`eventlens.streaming.event_time.visits`), computed in batch."""
    return visits.visit_report(_events(spark, folder))


def order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Final rows of the attribution stream (see :func:`eventlens.streaming.event_time.attributed_orders`), in batch."""
    return visits.order_attribution(_events(spark, folder))

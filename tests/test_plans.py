"""Physical plans keep the shapes that matter at scale: pruned scans, few shuffles, no single-task steps."""

from __future__ import annotations

import re

from eventlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return [line.strip() for line in plan.splitlines() if "Exchange" in line and "Reused" not in line]


def test_peak_rate_reads_one_column_and_shuffles_twice(spark, mid_dir):
    plan = _plan(jobs.log_peak_rate(spark, mid_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(cols.split("#")[0] == "line" and "," not in cols for cols in scans)
    shuffles = [e for e in _exchanges(plan) if "hashpartitioning" in e]
    assert len(shuffles) == 2
    assert "SinglePartition" not in plan


def test_running_sum_shuffles_rows_by_user_and_chunk(spark, mid_dir):
    plan = _plan(jobs.running_sum(spark, mid_dir))
    assert "SinglePartition" not in plan
    assert re.search(r"hashpartitioning\(user_id#\d+, _chunk#\d+L?, \d+\)", plan)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_watermark_prefix_is_single_partition_only_over_chunk_totals(spark, mid_dir):
    plan = _plan(jobs.window_late_rows(spark, mid_dir))
    lines = plan.splitlines()
    single = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert single
    for i in single:
        below = "\n".join(lines[i + 1:i + 4])
        assert "HashAggregate" in below or "Exchange hashpartitioning(_chunk" in below


def test_top2_limits_before_the_shuffle(spark, mid_dir):
    plan = _plan(jobs.table_aggregate_top2(spark, mid_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_band_join_matches_on_time_bucket(spark, mid_dir):
    plan = _plan(jobs.join_interval(spark, mid_dir))
    assert re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) \[_lb#\d+L?, b_user#\d+\]", plan)


def test_window_summary_aggregates_map_side(spark, mid_dir):
    plan = _plan(jobs.txn_window_summary(spark, mid_dir))
    assert plan.count("from_json") == 1
    assert re.search(r"(Hash|ObjectHash|Sort)Aggregate\(keys?=\[[^\]]*\], functions=\[partial_", plan)


def test_visits_carry_one_table_between_chunks(spark, mid_dir):
    plan = _plan(jobs.visit_report(spark, mid_dir))
    # The rows and that table each take one pass over the events, and each pass needs the watermark's two totals.
    assert plan.count("FileScan parquet") <= 6
    assert len(_exchanges(plan)) <= 22

"""Sources and sinks: options, CSV quirks, per-task clients, appends and labelled printing."""

from __future__ import annotations

import glob
import os

import pytest

from eventlens.plans import profiles
from eventlens.sinks.console import labelled
from eventlens.sinks.foreach import DryRunClient, send_partitions
from eventlens.sources.csv import read_user_profiles
from eventlens.sources.streams import broker_options, socket_lines


def test_broker_options_read_latest_values():
    opts = broker_options("broker:9092", "transactions", group="stats")
    assert opts["subscribe"] == "transactions" and opts["startingOffsets"] == "latest"
    assert opts["kafka.group.id"] == "stats" and opts["kafka.bootstrap.servers"] == "broker:9092"


def test_socket_source_is_a_stream_of_lines(spark):
    df = socket_lines(spark, "localhost", 9999)
    assert df.isStreaming and df.columns == ["line"]


def test_labelled_rows(spark):
    df = spark.createDataFrame([(1, "a")], "seq bigint, user_id string")
    assert labelled(df, "order").first().printed == 'order> {"seq":1,"user_id":"a"}'


class ClosingClient:
    """Records its close in a marker file and fails on its second batch."""

    def __init__(self, task_id, folder):
        self.task_id = task_id
        self.folder = folder
        self.batches = 0

    def send(self, rows):
        self.batches += 1
        if self.batches == 2:
            raise RuntimeError("made-up failure of the external store")

    def close(self):
        open(os.path.join(self.folder, f"closed-{self.task_id}-{os.getpid()}"), "w").close()


def test_client_is_closed_on_failure(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "closing")
    os.makedirs(folder, exist_ok=True)
    df = spark.range(10).selectExpr("id AS seq").coalesce(1)
    with pytest.raises(Exception):
        send_partitions(df, lambda task_id: ClosingClient(task_id, folder), batch_size=3).collect()
    assert glob.glob(os.path.join(folder, "closed-*"))


def test_dry_run_receipts_count_every_row(spark):
    df = spark.range(1000).selectExpr("id AS seq").repartition(4)
    receipts = send_partitions(df, DryRunClient, batch_size=64).collect()
    assert sum(r.rows_sent for r in receipts) == 1000


def test_profile_csv_with_bare_cr_line_ends(spark, scratch_dir):
    path = os.path.join(scratch_dir, "user_info.csv")
    header = "id,userId,userName,password,gender,age,phoneNumber,email,nickName,registerTime,createTime,updateTime"
    # Made-up profiles: one clean row, one with the text NULL, one with an unreadable age.
    rows = ["1, 1001 ,Ann,pw,F,30,123,a@example.com,ann,1000-01-01 00:00:00,2025-01-01 10:00,2025-01-02 10:00:05",
            "2,1002,,pw,NULL,NULL,NULL,NULL,,2025-01-01 10:00:00,2025-01-01 10:00,2025-01-02 10:00",
            "3,1003,Bo,pw,M,abc,1,b@example.com,bo,2025-01-01 10:00:00,2025-01-01 10:00,2025-01-02 10:00"]
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\r".join([header] + rows) + "\r")
    raw = read_user_profiles(spark, path)
    assert raw.count() == 3
    synced = {r.user_id: r for r in profiles.user_profile_sync(raw).collect()}
    assert sorted(synced) == [1001, 1002]
    assert synced[1002].gender is None and synced[1002].user_name == "" and synced[1002].age is None
    assert synced[1001].register_time.year == 1000
    table, quarantine = os.path.join(scratch_dir, "users"), os.path.join(scratch_dir, "users-rejects")
    profiles.append_profiles(raw, table, quarantine)
    profiles.append_profiles(raw, table, quarantine)
    assert spark.read.parquet(table).count() == 4
    assert [r.reason for r in spark.read.parquet(quarantine).collect()] == ["bad_age"]


def test_command_line_lists_and_runs_jobs(spark, small_dir, scratch_dir, capsys):
    from eventlens.__main__ import available_jobs, main

    assert "log_peak_rate" in available_jobs() and "word_top_k" in available_jobs()
    assert main(["--list"]) == 0
    assert "running_sum" in capsys.readouterr().out.split()
    out = os.path.join(scratch_dir, "cli-top")
    assert main(["word_top_k", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == 20

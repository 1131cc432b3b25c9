"""Event-time and keyed streams, fed in several batches with a stop between, against their batch forms."""

from __future__ import annotations

import os
import tempfile

import pytest

from eventlens.plans import shop
from eventlens.schemas import SHOP_LINES
from eventlens.session import use_rocksdb_state, use_utc
from eventlens.sources.tables import read_table
from eventlens.streaming import  keyed
from eventlens.streaming.timers import start_to_parquet
from tests.compare import spark_rows
from tests.test_streaming import _publish, _replay_files


class Replay:
    """Shop lines published in two parts; ``run`` starts a job after each part, from its checkpoint the second time."""

    def __init__(self, spark, folder):
        self.spark, self.work = spark, tempfile.mkdtemp(prefix="event-streams-")
        self.watched, staged = os.path.join(self.work, "lines"), os.path.join(self.work, "staged")
        os.makedirs(self.watched)
        os.makedirs(staged)
        self.paths = _replay_files(os.path.join(folder, "shop_lines.parquet"), staged, ["received_at", "seq"])

    def lines(self):
        return self.spark.readStream.schema(SHOP_LINES).option("maxFilesPerTrigger", 1).parquet(self.watched)

    def run(self, *jobs):
        for part, start in ((self.paths[:3], 0), (self.paths[3:], 10)):
            _publish(part, self.watched, start)
            for job in jobs:
                query = job()
                query.awaitTermination(300)
                assert query.exception() is None


@pytest.fixture
def rocksdb(spark):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    yield use_rocksdb_state(use_utc(spark))
    spark.conf.set(name, before)


@pytest.mark.parametrize("name, key, processor, batch_form", [
    ("top", "user_id", keyed.TopAmounts, shop.running_top_n), ("counts", "user_id", keyed.ProductCounts, shop.running_histogram),
    ("large", "user_id", keyed.LastLargeAmount, shop.last_large_amount_ttl),
    ("changes", "product_name", keyed.CountChanges, shop.aggregate_changelog)])
def test_keyed_streams_equal_batch(rocksdb, small_dir, name, key, processor, batch_form):
    replay = Replay(rocksdb, small_dir)
    path = os.path.join(replay.work, name)
    replay.run(lambda: start_to_parquet(keyed.follow_orders(replay.lines(), processor(), key), path,
                                        os.path.join(replay.work, "state"), available_now=True))
    want = batch_form(shop.shop_line_ingest(read_table(rocksdb, small_dir, "shop_lines")))
    assert spark_rows(rocksdb.read.parquet(path).select(*want.columns)) == spark_rows(want)

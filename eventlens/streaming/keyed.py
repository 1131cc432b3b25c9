"""Running values per user or product, one row per order, kept in Spark's state store between micro-batches.

Each processor puts the orders of its key in a batch in arrival order and goes through
them one by one, starting from the stored state; only what changed is stored again. The
state store must be RocksDB (:func:`eventlens.session.use_rocksdb_state`). A stream gives
the rows of the batch forms in :mod:`eventlens.plans.shop` if batches come in arrival order.
"""

from __future__ import annotations

import heapq
from abc import abstractmethod
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from eventlens.plans.joins import join_dynamic_threshold
from eventlens.plans.shop import orders, shop_line_ingest
from eventlens.streaming.batches import write_batch


class OrderProcessor(StatefulProcessor):
    """Goes through the orders of one key in arrival order."""

    schema: str

    @abstractmethod
    def each(self, orders_of_key: pd.DataFrame) -> list[tuple]:
        """The output rows of ``schema`` without the key for one batch of sorted orders, and the state brought up to date."""

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values(["received_at", "seq"])
        columns = [field.split()[0] for field in self.schema.split(", ")]
        yield pd.DataFrame(self.each(key[0], batch), columns=columns)

    def close(self) -> None:
        pass


class TopAmounts(OrderProcessor):
    """The user's largest amounts after each order, in a list state."""

    schema = "seq bigint, user_id string, top_amounts array<double>"

    def __init__(self, n: int = 3) -> None:
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.top = handle.getListState("top_amounts", "amount double")

    def each(self, user, batch):
        before = top = [amount for amount, in self.top.get()] if self.top.exists() else []
        out = []
        for seq, amount in zip(batch["seq"], batch["amount"]):
            top = heapq.nlargest(self.n, [*top, float(amount)])
            out.append((seq, user, top))
        if top != before:
            self.top.put([(amount,) for amount in top])
        return out


class ProductCounts(OrderProcessor):
    """How often the user has ordered each product after each order, in a map state with one entry per product."""

    schema = "seq bigint, user_id string, product_counts map<string,bigint>"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getMapState("product_counts", "product string", "n bigint")

    def each(self, user, batch):
        counts = {product: n for (product,), (n,) in self.counts.iterator()} if self.counts.exists() else {}
        out = []
        for seq, product in zip(batch["seq"], batch["product_name"]):
            counts[product] = counts.get(product, 0) + 1
            out.append((seq, user, dict(counts)))
        for product in batch["product_name"].unique():
            self.counts.updateValue((product,), (counts[product],))
        return out


class LastLargeAmount(OrderProcessor):
    """The user's last large amount before each order, unless no order came for ``ttl_seconds``.

    The clock is ``received_at``. Reading refreshes the state too. A timer removes the state of users who stay away.
    """

    schema = "seq bigint, user_id string, amount double, last_large_amount double"

    def __init__(self, large: float = 1000.0, ttl_seconds: float = 5.0) -> None:
        self.large, self.ttl_us = large, int(ttl_seconds * 1_000_000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last_large", "amount double, used_us bigint")

    def each(self, user, batch):
        stored, used = self.last.get() if self.last.exists() else (None, None)
        out = []
        for seq, amount, at in zip(batch["seq"], batch["amount"], batch["received_us"].tolist()):
            if used is not None and at - used >= self.ttl_us:
                stored = None
            out.append((seq, user, amount, stored))
            used = at
            if amount > self.large:
                stored = float(amount)
        self.last.update((stored, used))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(-(-(used + self.ttl_us) // 1000))
        return out

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.last.clear()
        return iter(())


class CountChanges(OrderProcessor):
    """The change log of a product's number of orders: +I 1 at first, then -U n-1 and +U n."""

    schema = "seq bigint, step int, product_name string, row_kind string, order_count bigint"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("order_count", "n bigint")

    def each(self, product, batch):
        n = self.count.get()[0] if self.count.exists() else 0
        out = []
        for seq in batch["seq"]:
            out += [(seq, 1, product, "-U", n), (seq, 2, product, "+U", n + 1)] if n else [(seq, 1, product, "+I", 1)]
            n += 1
        self.count.update((n,))
        return out


def follow_orders(lines: DataFrame, processor: OrderProcessor, key: str = "user_id", delay: str = "1 minute") -> DataFrame:
    """The rows that ``processor`` gives for a stream of raw shop lines.

    Arrival times are the clock of timers; ``delay`` is how far batches may overlap in them.
    """
    rows = orders(shop_line_ingest(lines)).select(
        "seq", "received_at", F.unix_micros("received_at").alias("received_us"), "user_id", "product_name", "amount")
    timed = isinstance(processor, LastLargeAmount)
    rows = rows.withWatermark("received_at", delay) if timed else rows
    return rows.groupBy(key).transformWithStateInPandas(processor, processor.schema, "Append", "EventTime" if timed else "None")


def start_threshold_orders(lines: DataFrame, rules: Callable[[], DataFrame], path: str, checkpoint_dir: str,
                           available_now: bool = False) -> StreamingQuery:
    """Write orders above the limit that held when they arrived.

    ``rules`` gives the table of limits as it is now; it is read again for every batch, so a new limit takes effect while
    the stream runs.
    """
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: write_batch(join_dynamic_threshold(shop_line_ingest(batch), rules()), path, batch_id))
    return (writer.trigger(availableNow=True) if available_now else writer).start()

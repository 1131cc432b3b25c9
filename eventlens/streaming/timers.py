"""Timer-driven streams with per-user state: inactivity deadlines and windows flushed while input is quiet.

Both use ``applyInPandasWithState``: the state of a user is small (the
latest order, or the user's open windows), and Spark calls the function
again when the user's timer expires even if no new input arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

DEADLINE_SCHEMA = "user_id string, fired_at timestamp, registered_by bigint"
FLUSH_SCHEMA = ("user_id string, window_start timestamp, window_end timestamp, fired_at timestamp, "
                "order_count bigint, total_amount double")


def deadlines(orders: DataFrame, timeout_ms: int = 10_000, watermark: str = "0 seconds") -> DataFrame:
    """Per user, a timer at (latest order's event time + ``timeout_ms``); a later order moves it.

    Timers fire when the event-time watermark passes them. Within a batch,
    an order followed by the user's next order more than ``timeout_ms``
    later fires at once. With input in event-time order this equals
    :func:`eventlens.plans.timers.keyed_deadline`.
    """
    import pandas as pd

    def step(key, batches, state):
        user = key[0]
        if state.hasTimedOut:
            last_ms, last_seq = state.get
            state.remove()
            yield pd.DataFrame({"user_id": [user], "fired_at": [pd.Timestamp(last_ms + timeout_ms, unit="ms")],
                                "registered_by": [last_seq]})
            return
        rows = pd.concat(list(batches)).sort_values(["event_ms", "seq"])
        fired = []
        prev = state.get if state.exists else None
        for ms, seq in zip(rows["event_ms"], rows["seq"]):
            if prev is not None and ms > prev[0] + timeout_ms:
                fired.append((prev[0] + timeout_ms, prev[1]))
            if prev is None or (ms, seq) > tuple(prev):
                prev = (int(ms), int(seq))
        state.update(prev)
        state.setTimeoutTimestamp(prev[0] + timeout_ms)
        if fired:
            yield pd.DataFrame({"user_id": [user] * len(fired),
                                "fired_at": [pd.Timestamp(t, unit="ms") for t, _ in fired],
                                "registered_by": [s for _, s in fired]})

    return (orders.withWatermark("event_time", watermark).select("user_id", "seq", "event_ms", "event_time")
            .groupBy("user_id").applyInPandasWithState(step, DEADLINE_SCHEMA, "last_ms bigint, last_seq bigint",
                                                       "append", GroupStateTimeout.EventTimeTimeout))


def idle_flush(orders: DataFrame, size_seconds: int = 10, timeout_seconds: int = 10) -> DataFrame:
    """Per user and event-time window, emit count and amount ``timeout_seconds`` of wall time after the
    window ends, whether or not more input arrives. Orders for a window already emitted are ignored."""
    import pandas as pd

    size_ms, wait_ms = size_seconds * 1000, timeout_seconds * 1000

    def step(key, batches, state):
        user = key[0]
        now = state.getCurrentProcessingTimeMs()
        if state.exists:
            starts, counts, sums = (list(v) for v in state.get)
        else:
            starts, counts, sums = [], [], []
        open_windows = dict(zip(starts, zip(counts, sums)))
        if not state.hasTimedOut:
            for pdf in batches:
                start = (pdf["event_ms"] // size_ms) * size_ms
                for s, amount in zip(start, pdf["amount"]):
                    if s + size_ms + wait_ms <= now and s not in open_windows:
                        continue
                    c, t = open_windows.get(int(s), (0, 0.0))
                    open_windows[int(s)] = (c + 1, t + float(amount))
        due = sorted(s for s in open_windows if s + size_ms + wait_ms <= now)
        remaining = {s: v for s, v in open_windows.items() if s not in due}
        if remaining:
            keys = sorted(remaining)
            state.update((keys, [remaining[s][0] for s in keys], [remaining[s][1] for s in keys]))
            state.setTimeoutDuration(max(1, min(keys) + size_ms + wait_ms - now))
        else:
            state.remove()
        if due:
            yield pd.DataFrame({
                "user_id": [user] * len(due),
                "window_start": [pd.Timestamp(s, unit="ms") for s in due],
                "window_end": [pd.Timestamp(s + size_ms, unit="ms") for s in due],
                "fired_at": [pd.Timestamp(s + size_ms + wait_ms, unit="ms") for s in due],
                "order_count": [open_windows[s][0] for s in due],
                "total_amount": [open_windows[s][1] for s in due]})

    return (orders.select("user_id", "event_ms", "amount").groupBy("user_id").applyInPandasWithState(
        step, FLUSH_SCHEMA, "starts array<bigint>, counts array<bigint>, sums array<double>", "append",
        GroupStateTimeout.ProcessingTimeTimeout))


def start_to_parquet(df: DataFrame, path: str, checkpoint_dir: str, processing_time: str | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Append a timer stream's output to a Parquet folder."""
    writer = (df.writeStream.outputMode("append").format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def event_ms_column(df: DataFrame) -> DataFrame:
    """Add ``event_ms`` from ``event_time`` for streams of typed orders that lack it."""
    return df.withColumn("event_ms", F.unix_millis("event_time"))

"""Hand rows to a caller-supplied client, one client per task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def send_partitions(df: DataFrame, open_client: Callable[[int], object], batch_size: int = 2000) -> DataFrame:
    """Send every row to a client opened once per task; returns one receipt row per task.

    ``open_client(task_id)`` returns an object with ``send(rows)`` and
    ``close()``; rows go in lists of at most ``batch_size``. The client is
    closed after the last row, also when sending fails. A retried task opens
    a new client and sends its rows again, so the client should upsert.
    """
    import pandas as pd
    from pyspark import TaskContext

    columns = df.columns

    def per_task(batches):
        ctx = TaskContext.get()
        task_id = ctx.partitionId() if ctx else 0
        client = open_client(task_id)
        sent = 0
        try:
            for pdf in batches:
                records = pdf[columns].to_dict("records")
                for start in range(0, len(records), batch_size):
                    chunk = records[start:start + batch_size]
                    client.send(chunk)
                    sent += len(chunk)
        finally:
            client.close()
        yield pd.DataFrame({"task": [task_id], "rows_sent": [sent]})

    return df.mapInPandas(per_task, "task int, rows_sent bigint")


def foreach_stream(df: DataFrame, writer, checkpoint_dir: str) -> StreamingQuery:
    """Stream each row to ``writer`` (an object with open(partition_id, epoch_id), process(row), close(error))."""
    return df.writeStream.option("checkpointLocation", checkpoint_dir).foreach(writer).start()


class DryRunClient:
    """A client that accepts rows and discards them: for trying a sink's plan and measuring its cost."""

    def __init__(self, task_id: int = 0):
        self.task_id = task_id
        self.received = 0

    def send(self, rows) -> None:
        self.received += len(rows)

    def close(self) -> None:
        self.received = self.received

"""Line-protocol points for a metrics store: as text files or sent in batches by a client."""

from __future__ import annotations

import gzip
from collections.abc import Callable

from pyspark.sql import DataFrame

from eventlens.sinks.files import write_lines


def write_points(points: DataFrame, path: str) -> None:
    """Write the ``point`` column as text lines (rerun-safe)."""
    write_lines(points, path, "point")


def send_points(points: DataFrame, open_client: Callable[[int], object], batch_size: int = 2000,
                compress: bool = False) -> DataFrame:
    """Send points in newline-joined batches (optionally gzip-compressed) to a client opened per task."""
    from eventlens.sinks.foreach import send_partitions

    class _Batcher:
        def __init__(self, task_id: int):
            self.client = open_client(task_id)

        def send(self, rows):
            body = "\n".join(r["point"] for r in rows).encode("utf-8")
            self.client.send(gzip.compress(body) if compress else body)

        def close(self):
            self.client.close()

    return send_partitions(points.select("point"), _Batcher, batch_size)

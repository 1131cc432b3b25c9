"""Placing documents on shards through a permutation-filled lookup table.

Every shard walks its own permutation of a prime-sized table; shards take
turns claiming the first free slot of their walk until the table is full. The
shares of the shards differ by one slot at most, and when a shard is added or
removed most slots stay where they were. A document's slot is a hash of its
id, so its shard is one lookup in a table whose size is fixed by a parameter
and which is therefore safe to broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the lookup table: a prime well above 100 times the shards of a large run.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the index of the shard that owns it. ``size`` must be a prime not below the number of shards."""
    if not shards or len(set(shards)) != len(shards) or size < len(shards):
        raise ValueError("shards must be distinct, at least one, and no more than the table has slots")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime")
    walks = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        walks.append([int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1])
    owner = [-1] * size
    free = size
    while free:
        for shard, walk in enumerate(walks):
            while owner[walk[0]] >= 0:
                walk[0] = (walk[0] + walk[1]) % size
            owner[walk[0]] = shard
            free -= 1
            if not free:
                break
    return owner


def place_on_shards(docs: DataFrame, shards: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
                    size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to each row of ``docs``; columns of these names are replaced.

    Rows without an id are placed by their text, so that they do not meet on one shard.
    """
    owner = lookup_table(shards, size)
    table = docs.sparkSession.createDataFrame([(k, shards[s]) for k, s in enumerate(owner)], "slot int, shard string")
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col))).otherwise(F.xxhash64(F.col(text_col)))
    rows = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(size)).cast("int"))
    return rows.join(F.broadcast(table), "slot").select(*[c for c in rows.columns if c != "slot"], "slot", "shard")

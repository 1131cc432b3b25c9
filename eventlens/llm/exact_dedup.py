"""Exact de-duplication by content hash, with the bytes compared inside each group.

Rows are grouped by a 128-bit hash of their text. The same aggregation keeps
the smallest and the largest text of a group: when they are equal, all texts
of the group are, so a group is proven free of collisions without bringing
its rows together. Aggregation starts inside each task, so a text that fills
a third of the corpus leaves every task as one row. Should texts ever collide,
the groups concerned are divided by the text itself.

Missing texts count as empty. Ids may be missing or repeat; of rows with the
same id and the same text one is kept. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import materialise


def content_hash(text: Column) -> Column:
    """128-bit hash of a text as 16 bytes."""
    return F.unhex(F.md5(text))


def _text_groups(docs: DataFrame, id_col: str, text_col: str, keep: str, digest: Callable[[Column], Column]
                 ) -> tuple[DataFrame, bool]:
    """One row per distinct text: (_hash, _variant, keep_id, group_size); and whether any hashes collided.

    ``_variant`` is NULL unless different texts share the hash; then it is the text.
    """
    stays = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")).withColumn(
        "_hash", digest(F.col("_text")))
    sizes = [stays("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    groups = materialise(
        rows.groupBy("_hash").agg(*sizes, (F.min("_text") != F.max("_text")).alias("_mixed")), "text-groups")
    mixed = groups.filter("_mixed").select("_hash")
    clean = groups.filter(~F.col("_mixed")).select("_hash", F.lit(None).cast("string").alias("_variant"), "keep_id",
                                                   "group_size")
    if mixed.isEmpty():
        return clean, False
    divided = rows.join(mixed, "_hash", "left_semi").groupBy("_hash", F.col("_text").alias("_variant")).agg(*sizes)
    return clean.unionByName(divided), True


def label_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                       digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Per row of ``docs``: its id, the id that stays of its group, the group's size, whether it stays, its SHA-256.

    ``keep`` says which id of a group stays, the 'smallest' or the 'largest'.
    """
    groups, collided = _text_groups(docs, id_col, text_col, keep, digest)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias(id_col), digest(text).alias("_hash"),
                       F.sha2(text, 256).alias("text_sha256"), *([text.alias("_text")] if collided else []))
    on = F.col("r._hash") == F.col("g._hash")
    if collided:
        on = on & (F.col("_variant").isNull() | (F.col("_variant") == F.col("_text")))
    return rows.alias("r").join(groups.alias("g"), on).select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                      digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    The join is on hash and id together, so the copies of one text spread over all tasks.
    """
    groups, collided = _text_groups(docs, id_col, text_col, keep, digest)
    text = F.coalesce(F.col(f"d.{text_col}"), F.lit(""))
    rows = docs.withColumn("_hash", digest(F.coalesce(F.col(text_col), F.lit(""))))
    on = (F.col("d._hash") == F.col("g._hash")) & F.col(f"d.{id_col}").eqNullSafe(F.col("g.keep_id"))
    if collided:
        on = on & (F.col("g._variant").isNull() | (F.col("g._variant") == text))
    kept = rows.alias("d").join(groups.alias("g"), on, "left_semi")
    return kept.dropDuplicates(["_hash", id_col, *([text_col] if collided else [])]).select(*docs.columns)

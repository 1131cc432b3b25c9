"""Exact near-duplicate search: texts whose sets of word n-grams have a Jaccard similarity of at least a threshold.

1. Each text becomes the set of its n-grams, as 48-bit hashes. Tasks send every
   distinct hash once, packed, to find those that occur in one text only. A text
   with too many of these has no partner; in varied text that settles most.
2. The others are ordered alike: unshared n-grams first, then by hash. Two similar
   sets share n-grams within a prefix of this order. The prefix is extended until
   so many are shared there that they cannot all be kept apart by n-grams that
   only one of the two has. Rare n-grams are indexed one by one. For texts that
   begin with frequent ones, common passages for instance, combinations of two
   that follow each other in the extended prefix are indexed as well, which far
   fewer texts have in common.
3. Texts with a common index entry are verified on their whole sets. First each
   entry's texts are compared with one of them, which joins large groups of copies
   without comparing all their pairs; then with those texts of the entry that are
   still in other components. No link between components is lost.

Texts with the same set are one node throughout. The result states components,
the texts that links connect, not links.

Words are runs of characters other than ASCII white space, A-Z lower-cased. A text
with fewer words than an n-gram has its whole sequence as its only element. Missing,
empty and blank texts have an empty set and are linked with nothing. Ids are numbers
and may be missing or repeat.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.storage import materialise
from eventlens.llm.text_blocks import StretchHasher, byte_blocks, mix, word_bounds

U = np.uint64
#: Elements and texts that a task gathers before it sends them on; texts are numbered with 16 bits.
CHUNK_ITEMS, CHUNK_TEXTS = 1 << 21, 65_000
#: Stands for several texts of a chunk.
MANY = 0xFFFF
#: Nodes that a single n-gram may lead to; those of more are indexed in combinations.
FREQUENT = 32
#: Times that each entry's texts are compared with one of them, another each time, before the rest is compared in full.
STAR_ROUNDS = 2
#: 64-bit words of a set's sketch, which has a bit for each remainder of its elements.
SKETCH = 16
#: Remainders by which the elements of sets too large for a sketch are counted.
COUNTS = 2048
#: Index entries of a text that are compared to make each pair of texts once.
LOWEST = 12
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_PACKED = ("bucket int, asked boolean, chunk string, first long, items binary, texts binary, "
           "ids array<bigint>, sizes array<int>, prints array<binary>")
_SETS = "id bigint, n_items int, print binary, items array<bigint>, n_shared int, sketch array<bigint>, counts binary"


def _elements(column, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts the first one's row, and text and 48-bit hash of each n-gram, repeated ones too."""
    factors = [U(pow(0xFF51AFD7ED558CCD, k, 1 << 64)) for k in range(words)]
    for first, data, offsets in byte_blocks(column):
        starts, ends, rows = word_bounds(data, offsets)
        hashes = StretchHasher(LOWER[data])(starts, ends)
        size = np.bincount(rows, minlength=len(offsets) - 1)
        length = np.minimum(size, words)[rows]
        grams = np.zeros(len(hashes), U)
        for k in range(words):
            part = np.zeros(len(hashes), U)
            part[:len(hashes) - k] = hashes[k:]
            grams += np.where(k < length, part, U(0)) * factors[k]
        place = np.arange(len(rows)) - (np.cumsum(size) - size)[rows]
        whole = place + length <= size[rows]
        yield first, len(offsets) - 1, rows[whole], mix(grams[whole] + length[whole].astype(U)) >> U(16)


def _pack(items: np.ndarray) -> tuple[int, bytes]:
    """Sorted numbers as the first one and the steps between them."""
    steps = np.diff(items, prepend=items[:1])
    return int(items[0]), steps.astype(np.uint32 if steps.max() < 1 << 32 else U).tobytes()


def _unpack(first: int, items: bytes, texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    owners = np.frombuffer(texts, np.uint16)
    steps = np.frombuffer(items, np.uint32 if len(items) == 4 * len(owners) else U)
    return U(first) + np.cumsum(steps, dtype=U), owners


def _chunk_rows(ids: list, blocks: list[np.ndarray], buckets: int) -> Iterator[dict]:
    """Rows for a chunk of texts: what it asks the buckets, what it knows by itself, and its texts."""
    chunk, n = uuid.uuid4().hex, len(ids)
    home = int(chunk[:8], 16) % buckets
    keys = np.sort(np.concatenate(blocks)) if blocks else np.zeros(0, U)  # hash in 48 bits, text in 16
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    items, texts = keys >> U(16), (keys & U(0xFFFF)).astype(np.uint16)
    prints = np.zeros((n, 2), U)
    np.add.at(prints[:, 0], texts, mix(items))
    np.add.at(prints[:, 1], texts, mix(items ^ U(0x5555555555555555)))
    yield {"bucket": home, "chunk": chunk, "ids": ids, "sizes": np.bincount(texts, minlength=n).tolist(),
           "prints": [p.tobytes() for p in prints]}
    if not len(items):
        return
    new = np.concatenate([[True], items[1:] != items[:-1]])
    alone = new & np.concatenate([new[1:], [True]])
    if not alone.all():
        first, packed = _pack(items[~alone])
        yield {"bucket": home, "chunk": chunk, "first": first, "items": packed, "texts": texts[~alone].tobytes()}
    asked, texts = items[new], np.where(alone, texts, np.uint16(MANY))[new]
    cuts = np.searchsorted(asked, np.array([(k << 48) // buckets for k in range(buckets + 1)], U))
    for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            first, packed = _pack(asked[a:b])
            yield {"bucket": bucket, "chunk": chunk, "first": first, "items": packed, "texts": texts[a:b].tobytes(),
                   "asked": True}


def ngram_sets(docs: DataFrame, id_col: str, text_col: str, words: int, similarity: int) -> DataFrame:
    """One row per text: id, size and fingerprint of its set, and, if it may have a partner, its shared elements.

    Of texts with one fingerprint some, at least one, have the elements; ``n_shared`` is NULL without a possible partner.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        schema = pa.schema([("bucket", pa.int32()), ("asked", pa.bool_()), ("chunk", pa.string()), ("first", pa.int64()), ("items", pa.binary()),
                            ("texts", pa.binary()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                            ("prints", pa.list_(pa.binary()))])
        ids, blocks, items = [], [], 0

        def flush() -> Iterator:
            for row in _chunk_rows(ids, blocks, buckets):
                yield pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, size, rows, hashes in _elements(batch.column(1), words):
                for low in range(0, size, CHUNK_TEXTS):  # a block of very short texts may exceed a chunk
                    high = min(low + CHUNK_TEXTS, size)
                    if ids and (items + len(hashes) > CHUNK_ITEMS or len(ids) + high - low > CHUNK_TEXTS):
                        yield from flush()
                        ids, blocks, items = [], [], 0
                    a, b = np.searchsorted(rows, [low, high])
                    blocks.append(hashes[a:b] << U(16) | (rows[a:b] - low + len(ids)).astype(U))
                    ids += names[first + low:first + high]
                    items += b - a
        if ids:
            yield from flush()

    def share(table):
        """Elements of a bucket that several chunks have, sent back to the chunks where one text has them."""
        import pyarrow as pa

        rows = table.to_pylist()
        asked = [row for row in rows if row["asked"]]
        out = [{c: row[c] for c in back.names} for row in rows if not row["asked"]]
        if len(asked) > 1:
            parts = [_unpack(row["first"], row["items"], row["texts"]) for row in asked]
            items = np.concatenate([part[0] for part in parts])
            order = np.argsort(items, kind="stable")
            same = np.flatnonzero(items[order][1:] == items[order][:-1])
            shared = np.zeros(len(items), bool)
            shared[order[same]] = shared[order[same + 1]] = True
            bounds = np.cumsum([0, *(len(part[0]) for part in parts)])
            for row, (own, texts), a, b in zip(asked, parts, bounds, bounds[1:]):
                mine = shared[a:b] & (texts != MANY)
                if mine.any():
                    first, packed = _pack(own[mine])
                    out.append({"chunk": row["chunk"], "first": first, "items": packed, "texts": texts[mine].tobytes()})
        return pa.Table.from_pylist(out, schema=back)

    def gather(table):
        """Per text of a chunk its set."""
        import pyarrow as pa

        rows = table.to_pylist()
        facts = next(row for row in rows if row["ids"] is not None)
        parts = [_unpack(row["first"], row["items"], row["texts"]) for row in rows if row["items"] is not None]
        keys = np.sort(np.concatenate([owners.astype(U) << U(48) | items for items, owners in parts])) if parts else (
            np.zeros(0, U))
        cuts = np.searchsorted(keys, np.arange(len(facts["ids"]) + 1, dtype=U) << U(48))
        out, seen = [], set()
        for k, (name, size, mark) in enumerate(zip(facts["ids"], facts["sizes"], facts["prints"])):
            row = {"id": name, "n_items": size, "print": mark}
            if size and 100 * (cuts[k + 1] - cuts[k]) >= similarity * size:
                row["n_shared"] = int(cuts[k + 1] - cuts[k])
                if mark not in seen:
                    seen.add(mark)
                    row["items"] = (keys[cuts[k]:cuts[k + 1]] & U((1 << 48) - 1)).astype(np.int64)
                    bits = np.zeros(64 * SKETCH, bool)
                    bits[row["items"] % len(bits)] = True
                    row["sketch"] = np.packbits(bits).view(np.int64)
                    if len(row["items"]) > 64 * SKETCH:
                        counts = np.bincount(row["items"] % COUNTS, minlength=COUNTS)
                        row["counts"] = np.minimum(counts, 255).astype(np.uint8).tobytes()
            out.append(row)
        return pa.Table.from_pylist(out, schema=sets)

    import pyarrow as pa

    back = pa.schema([("chunk", pa.string()), ("first", pa.int64()), ("items", pa.binary()), ("texts", pa.binary()),
                      ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("prints", pa.list_(pa.binary()))])
    sets = pa.schema([("id", pa.int64()), ("n_items", pa.int32()), ("print", pa.binary()), ("items", pa.list_(pa.int64())),
                      ("n_shared", pa.int32()), ("sketch", pa.list_(pa.int64())), ("counts", pa.binary())])
    packed = docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(scan, _PACKED)
    answered = packed.groupBy("bucket").applyInArrow(share, _PACKED.removeprefix("bucket int, asked boolean, "))
    return answered.groupBy("chunk").applyInArrow(gather, _SETS)


def _index(nodes: DataFrame, similarity: int) -> DataFrame:
    """Index entries (entry, node) of nodes (node, n_items, n_shared, items)."""
    size, unshared = F.col("n_items"), F.col("n_items") - F.col("n_shared")
    head = lambda n: F.slice("items", F.lit(1), F.greatest(F.lit(0), n - unshared).cast("int"))
    # Elements that one of two similar sets may lack, and elements that only one of the two may have at all.
    lacking = size - F.ceil(size * similarity / 100)
    apart = F.floor(size * (100 - similarity) / similarity + 1e-9)
    # The first common element lies within the prefix of ``lacking + 1`` elements of both sets.
    singles = nodes.select("node", F.explode(head(lacking + 1)).alias("entry"))
    counts = materialise(singles.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "ngram-counts")
    rows = materialise(singles.join(counts, "entry"), "ngram-prefixes")
    # If it is frequent, the first ``apart + 2`` common elements count: two of them are neighbours in both sets.
    mixed = nodes.join(rows.filter(F.col("n") > FREQUENT).select("node").distinct(), "node", "left_semi").select(
        "node", head(lacking + apart + 2).alias("run"))
    pairs = mixed.select("node", F.explode(F.zip_with(
        F.slice("run", F.lit(1), F.greatest(F.size("run") - 1, F.lit(0))), F.slice("run", F.lit(2), F.size("run")),
        lambda a, b: F.xxhash64(a, b))).alias("entry"))
    return rows.filter(F.col("n") <= FREQUENT).select("node", "entry").unionByName(pairs)


def _possible(pairs: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) without those of two large sets whose elements' counts by remainder differ too much."""
    def compare(batches: Iterator) -> Iterator:
        for batch in batches:
            keep = []
            for a, b, total, x, y in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "total", "x", "y"))):
                apart = 0 if x is None or y is None else int(np.abs(
                    np.frombuffer(x, np.uint8).astype(np.int16) - np.frombuffer(y, np.uint8)).sum())
                keep.append((100 + similarity) * apart <= (100 - similarity) * total)
            yield batch.select(["a", "b"]).filter(pa_array(keep))

    def pa_array(values: list[bool]):
        import pyarrow as pa

        return pa.array(values, pa.bool_())

    one, two = (nodes.select(F.col("node").alias(c), F.col("counts").alias(name), F.col("n_items").alias(f"n_{c}"))
                for c, name in (("a", "x"), ("b", "y")))
    return pairs.join(one, "a").join(two, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), "x", "y").filter(
        100 * F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b")).mapInArrow(compare, "a bigint, b bigint")


def _verified(pairs: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    one, two = (nodes.select(F.col("node").alias(c), F.col("items").alias(f"items_{c}"), F.col("n_items").alias(f"n_{c}"))
                for c in "ab")
    common = F.size(F.array_intersect("items_a", "items_b"))
    possible = materialise(_possible(pairs, nodes, similarity), "ngram-pairs")
    return possible.join(one, "a").join(two, "b").filter(
        100 * common >= similarity * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                              similarity: int = 75) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, the size of its set, and ``component_id``.

    ``component_id`` is the smallest id among the texts that links lead to, the text itself included.
    ``similarity`` is the least Jaccard similarity of a link, in percent; the index is complete from 75 on.
    """
    if not 75 <= similarity <= 100:
        raise ValueError("similarity must lie between 75 and 100")
    sets = materialise(ngram_sets(docs, id_col, text_col, words, similarity), "ngram-sets")
    nodes = materialise(sets.filter("n_shared is not null").groupBy("print").agg(
        F.coalesce(F.min("id"), F.xxhash64("print")).alias("node"), F.first("n_items").alias("n_items"),
        F.first("n_shared").alias("n_shared"), F.first("items", ignorenulls=True).alias("items"),
        F.first("sketch", ignorenulls=True).alias("sketch"), F.first("counts", ignorenulls=True).alias("counts")), "ngram-nodes")
    entries = materialise(_index(nodes, similarity), "ngram-index")
    links, members = None, entries.withColumn("part", F.col("node"))
    for number in range(STAR_ROUNDS):
        heads = members.groupBy("entry").agg(F.min_by("node", F.xxhash64("node", F.lit(number))).alias("head"), (
            F.min("part") < F.max("part")).alias("open"))
        stars = members.join(heads.filter("open").drop("open"), "entry").filter("node != head").select(
            F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct()
        found = materialise(_verified(stars, nodes, similarity), "ngram-links")
        links = found if links is None else links.unionByName(found)
        parts = materialise(connected_components(links), "ngram-parts")
        members = entries.join(parts, "node", "left").select("entry", "node", F.coalesce("component", "node").alias("part"))
    members = materialise(members, "ngram-members")
    split = members.groupBy("entry").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    rest = members.join(split.select("entry"), "entry", "left_semi")
    # Two texts of a large group share many entries. Their pair is made at the first entry that both have among their
    # lowest, and only if there is none at every common entry.
    lowest = rest.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("entry")), 1, LOWEST).alias("lowest"))
    rest = materialise(rest.join(lowest, "node").join(nodes.drop("items", "counts"), "node"), "ngram-rest")
    x, y = rest.alias("x"), rest.alias("y")
    first = F.array_min(F.array_intersect("x.lowest", "y.lowest"))
    # Elements that only one of the two has: the unshared ones, and one at least for each bit that differs.
    apart = F.col("x.n_items") - F.col("x.n_shared") + F.col("y.n_items") - F.col("y.n_shared") + sum(
        F.bit_count(F.get("x.sketch", F.lit(k)).bitwiseXOR(F.get("y.sketch", F.lit(k)))) for k in range(SKETCH))
    near = (100 + similarity) * apart <= (100 - similarity) * (F.col("x.n_items") + F.col("y.n_items"))
    pairs = x.join(y, (F.col("x.entry") == F.col("y.entry")) & (F.col("x.part") < F.col("y.part")) & near & F.coalesce(
        F.col("x.entry") == first, F.lit(True))).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    found = materialise(_verified(pairs, nodes, similarity), "ngram-links")
    parts = connected_components(links.unionByName(found))
    named = materialise(nodes.join(parts, "node", "left").select("print", F.coalesce("component", "node").alias("part")),
                        "ngram-components")
    return sets.join(named, "print", "left").select(
        F.col("id").alias(id_col), F.col("n_items").cast("bigint").alias("n_shingles"),
        F.when(F.col("n_shared").isNotNull(), F.col("part")).otherwise(F.col("id")).alias("component_id"))

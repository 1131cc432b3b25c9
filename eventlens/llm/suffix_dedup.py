"""Exact removal of passages that occur more than once in a corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
somewhere else, in another text or in the same one.

1. Every string of that length has a smallest hash among its short grams. Equal
   strings have the same one, so neighbouring strings are taken together in runs
   by this key, and only runs whose key occurs again are looked at further.
2. The text under such runs is cut out. Equal cuts are merged, in the tasks that make them and
   again where the different cuts of a key meet.
3. There the suffixes that begin at the key's gram are sorted: all that are not
   told apart yet are compared with one of them, by binary search for the longest
   common extension on prefix hashes. Neighbours in the order have the longest common
   extensions, to the right, and in the same way to the left; together they bound
   the strings that can occur again, and these are confirmed by two hashes.

A passage in very many different surroundings would bring as many cuts to one
task. The cuts of such keys are spread instead, and Spark counts the hashes of
their strings.

Texts are treated as UTF-8 bytes; missing ones are empty. Equal texts are handled
once and ids are not used, so they may be missing or repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import materialise
from eventlens.llm.text_blocks import StretchHasher, byte_blocks, mix

U = np.uint64
#: Length of repeated strings, and of the grams whose smallest hash is their key.
LENGTH, GRAM = 400, 16
#: Grams in a string of that length.
GRAMS = LENGTH - GRAM + 1
#: Low bits of a gram's hash that give way to its place.
PLACE = U((1 << 21) - 1)
#: Runs with one key from which on its strings are counted by Spark; together their cuts take some 13 MB.
HOT = 1 << 14
#: Bytes of text that a task holds to merge equal cuts, and that it scans for keys and compares at a time.
HELD, SCANNED, COMPARED = 1 << 25, 1 << 18, 1 << 20


def _gram_hashes(hasher: StretchHasher) -> np.ndarray:
    return mix(hasher.every(GRAM)) & ~PLACE


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values.

    Minima are accumulated over blocks of that width from either side; a window ends one block and begins the next.
    """
    windows = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, U(0xFFFFFFFFFFFFFFFF))
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[:windows], after[width - 1:width - 1 + windows])


def window_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each string of ``LENGTH`` bytes the smallest hash of its grams and where that gram is first; all hashes."""
    if len(data) < LENGTH:
        return (np.zeros(0, U),) * 3
    grams = _gram_hashes(StretchHasher(data))
    first = _window_minima(grams | (np.arange(len(grams), dtype=U) & PLACE), GRAMS)
    return first & ~PLACE, first & PLACE, grams


def _runs(batches: Iterator) -> Iterator:
    """Runs of strings with one key: hash of the text, key, first and last start, and whether the gram occurs twice."""
    import pyarrow as pa

    for batch in batches:
        for first, data, offsets in byte_blocks(batch.column(1), SCANNED):
            keys, gram, grams = window_keys(data)
            begin, end = offsets[:-1], offsets[1:] - LENGTH + 1  # of the strings that lie within each text
            new = np.union1d(np.flatnonzero(keys[1:] != keys[:-1]) + 1, begin[begin < end])
            text = np.searchsorted(offsets, new, side="right") - 1
            inside = new < end[text]
            new, text = new[inside], text[inside]
            if not len(new):
                continue
            stop = np.minimum(np.append(new[1:], len(keys)), end[text])
            # The gram occurs twice if its hash is there without its first place.
            others = np.append(grams, PLACE)
            others[new + ((gram[new] - new.astype(U)) & PLACE).astype(np.int64)] = U(0xFFFFFFFFFFFFFFFF)
            twice = np.minimum.reduceat(others, np.stack([new, stop + GRAMS - 1], 1).ravel())[::2] == keys[new]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(first + text)), pa.array(keys[new].view(np.int64)),
                pa.array((new - begin[text]).astype(np.int32)), pa.array((stop - 1 - begin[text]).astype(np.int32)), pa.array(twice)],
                ["hash", "key", "start", "stop", "twice"])


def _cuts(batch) -> Iterator[tuple[bytes, int, bytes, int, bytes, int]]:
    """The text under each run: hash of the text, the run's start, fingerprint of the cut, key, bytes, number of texts."""
    for row in batch.to_pylist():
        data = row["text"].encode()
        for run in row["runs"]:
            body = data[run["start"]:run["stop"] + LENGTH]
            yield row["hash"], run["start"], hashlib.blake2b(body, digest_size=16).digest(), run["key"], body, row["n"]


def _places(batches: Iterator) -> Iterator:
    """Where each cut lies."""
    import pyarrow as pa

    schema = pa.schema([("hash", pa.binary()), ("start", pa.int32()), ("cut", pa.binary())])
    for batch in batches:
        yield pa.RecordBatch.from_pylist([{"hash": text, "start": start, "cut": cut} for text, start, cut, *_ in _cuts(batch)], schema=schema)


def _bodies(batches: Iterator) -> Iterator:
    """The different cuts of a task's texts, with the number of texts of each; equal ones are merged before they travel."""
    import pyarrow as pa

    schema = pa.schema([("key", pa.int64()), ("cut", pa.binary()), ("body", pa.binary()), ("n", pa.int64())])

    def merged() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"key": key, "cut": cut, "body": body, "n": n} for cut, (key, body, n) in held.items()], schema=schema)

    held, size = {}, 0
    for batch in batches:
        for _, _, cut, key, body, n in _cuts(batch):
            if cut in held:
                held[cut][2] += n
                continue
            held[cut] = [key, body, n]
            size += len(body)
            if size > HELD:
                yield merged()
                held, size = {}, 0
    yield merged()


class Suffixes:
    """Suffixes of pieces of one array, compared by hashes; or what stands before their places, read backwards."""

    def __init__(self, data: np.ndarray, hasher: StretchHasher, backwards: bool = False) -> None:
        self.data, self.hasher, self.backwards = data, hasher, backwards

    def _hash(self, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        return self.hasher.raw(at - size, at) if self.backwards else self.hasher.raw(at, at + size)

    def _next(self, at: np.ndarray, depth: np.ndarray, rooms: np.ndarray) -> np.ndarray:
        """The byte after the first ``depth``, -1 where the suffix ends."""
        more = depth < rooms
        found = np.full(len(at), -1)
        found[more] = self.data[at[more] - depth[more] - 1 if self.backwards else at[more] + depth[more]]
        return found

    def common(self, a: np.ndarray, b: np.ndarray, rooms: np.ndarray) -> np.ndarray:
        """Length of the longest common extension of the suffixes at ``a`` and ``b``, by binary search."""
        low, high = np.zeros(len(a), np.int64), rooms
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self._hash(a, middle) == self._hash(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def sort(self, at: np.ndarray, rooms: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Order of the suffixes at ``at``, ``rooms`` bytes long, within their groups.

        Suffixes that are not told apart yet form a class. All are compared with one from the middle of their class; how
        far they follow it, and the byte after that, put them in order and divide the class.
        """
        order = np.lexsort((rooms, groups))
        new = np.append(True, np.diff(groups[order]) != 0)[:len(order)]  # where a class begins
        tied = np.flatnonzero(~(new & np.append(new[1:], True)[:len(order)]))
        while len(tied):
            some, first = order[tied], np.flatnonzero(new[tied])
            which = np.cumsum(new[tied]) - 1
            middle = some[(first + np.append(first[1:], len(tied))) >> 1][which]
            same = self.common(at[some], at[middle], np.minimum(rooms[some], rooms[middle]))
            byte = self._next(at[some], same, rooms[some])
            # Smaller ones come before the middle one and larger ones after it, those that follow it further next to it.
            place = np.where(byte > self._next(at[middle], same, rooms[middle]), 2 * LENGTH + 1 - same, same)
            by = np.lexsort((rooms[some], byte, place, which))
            order[tied], byte, place = some[by], byte[by], place[by]
            # Suffixes of one class that end at the same depth are equal and need no further order.
            new[tied[1:]] |= (place[1:] != place[:-1]) | (byte[1:] != byte[:-1]) | (byte[1:] < 0)
            tied = tied[~(new[tied] & np.append(new, True)[tied + 1])]
        return order

    def shared(self, at: np.ndarray, rooms: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The longest extension that each suffix shares with another of its group: with a neighbour in their order."""
        order = self.sort(at, rooms, groups)
        a, b = order[:-1], order[1:]
        near = groups[a] == groups[b]
        a, b = a[near], b[near]
        same = self.common(at[a], at[b], np.minimum(rooms[a], rooms[b]))
        most = np.zeros(len(at), np.int64)
        most[a] = same
        most[b] = np.maximum(most[b], same)
        return most


def repeated_windows(bodies: list[bytes], keys: np.ndarray) -> list[np.ndarray]:
    """Per body the starts of its strings of ``LENGTH`` bytes that occur again in a body with the same key."""
    data = np.frombuffer(b"".join(bodies), np.uint8)
    sizes = np.array([*map(len, bodies)])
    bounds = np.append(0, np.cumsum(sizes))
    hasher = StretchHasher(data)
    grams = _gram_hashes(hasher)
    anchors = np.flatnonzero(grams == np.repeat(keys, sizes)[:len(grams)])
    owner = np.searchsorted(bounds, anchors, side="right") - 1
    inside = anchors + GRAM <= bounds[owner + 1]
    anchors, owner = anchors[inside], owner[inside]
    # Where all that a string around an anchor can hold occurs again, as in long runs of one character, every such string
    # is a candidate, and one of these anchors stands for the others.
    begin, end = anchors + GRAM - LENGTH, anchors + LENGTH
    inner = np.flatnonzero((begin >= bounds[owner]) & (end <= bounds[owner + 1]))
    _, one, which, times = np.unique(hasher(begin[inner], end[inner]), return_index=True, return_inverse=True, return_counts=True)
    left, right = np.zeros((2, len(anchors)), np.int64)
    alone = np.ones(len(anchors), bool)
    alone[inner] = False
    alone[inner[one]] = True
    some = np.flatnonzero(alone)
    before, after = np.minimum(anchors - bounds[owner], LENGTH), np.minimum(bounds[owner + 1] - anchors, LENGTH)
    _, group = np.unique(keys, return_inverse=True)
    right[some] = Suffixes(data, hasher).shared(anchors[some], after[some], group[owner[some]])
    # Only anchors with room for the rest of a string before them need the same to the left.
    some = some[right[some] + before[some] >= LENGTH]
    left[some] = Suffixes(data, hasher, backwards=True).shared(anchors[some], before[some], group[owner[some]])
    again = inner[times[which] > 1]
    left[again] = right[again] = LENGTH
    low = np.maximum(anchors - left, begin)
    high = np.minimum(anchors + right - LENGTH, anchors) + 1
    some = np.flatnonzero(low < high)
    # Candidates from low to high; ranges that overlap are merged.
    some = some[np.argsort(low[some])]
    low, high = low[some], np.maximum.accumulate(high[some])
    new = np.flatnonzero(np.append(True, low[1:] > high[:-1])[:len(low)])
    starts = np.concatenate([np.zeros(0, np.int64), *map(np.arange, low[new], high[np.append(new[1:], len(low))[:len(new)] - 1])])
    first = hasher(starts, starts + LENGTH)
    second = StretchHasher(data, seed=1)(starts, starts + LENGTH)
    order = np.lexsort((second, first))
    same = np.flatnonzero((first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1]))
    again = np.zeros(len(starts), bool)
    again[order[same]] = again[order[same + 1]] = True
    found = starts[again]
    return [found[a:b] - bounds[k] for k, (a, b) in enumerate(zip(*(np.searchsorted(found, x) for x in (bounds[:-1], bounds[1:]))))]


def _spans(starts: np.ndarray) -> list[int]:
    """Bounds of the bytes that strings at ``starts`` (ascending) cover, one after the other."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > LENGTH)
    return np.stack([starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + LENGTH], 1).ravel().tolist()


def _compare(batches: Iterator) -> Iterator:
    """Spans of repeated strings in different cuts that come in the order of their keys."""
    import pyarrow as pa

    schema = pa.schema([("cut", pa.binary()), ("spans", pa.list_(pa.int32()))])

    def compared() -> pa.RecordBatch:
        keys = np.array([row["key"] for row in rows], np.int64).view(U)
        out = []
        for row, starts in zip(rows, repeated_windows([row["body"] for row in rows], keys) if rows else ()):
            if row["n"] > 1:
                out.append({"cut": row["cut"], "spans": [0, len(row["body"])]})
            elif len(starts):
                out.append({"cut": row["cut"], "spans": _spans(starts)})
        return pa.RecordBatch.from_pylist(out, schema=schema)

    rows, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size > COMPARED and row["key"] != rows[-1]["key"]:  # whole keys together
                yield compared()
                rows, size = [], 0
            rows.append(row)
            size += len(row["body"])
    yield compared()


def _strings(batches: Iterator) -> Iterator:
    """Two hashes of every string of ``LENGTH`` bytes in the cuts, and where it starts."""
    import pyarrow as pa

    for batch in batches:
        for cut, body in zip(batch.column("cut").to_pylist(), batch.column("body").to_pylist()):
            data = np.frombuffer(body, np.uint8)
            starts = np.arange(len(data) - LENGTH + 1)
            first, second = (StretchHasher(data, seed=seed)(starts, starts + LENGTH).view(np.int64) for seed in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array([cut] * len(starts), pa.binary()), pa.array(starts.astype(np.int32)), pa.array(
                first), pa.array(second)], ["cut", "start", "first", "second"])


def _joined(batches: Iterator) -> Iterator:
    """Spans of the repeated strings of each cut, from where they start."""
    import pyarrow as pa

    for batch in batches:
        spans = [_spans(np.sort(np.array(starts, np.int64))) for starts in batch.column("starts").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("cut"), pa.array(spans, pa.list_(pa.int32()))], ["cut", "spans"])


def _counted_spans(bodies: DataFrame) -> DataFrame:
    """Spans of repeated strings in the cuts of hot keys, by counting the strings: no key meets in one task."""
    cuts = materialise(bodies.groupBy("cut").agg(F.first("body").alias("body"), F.sum("n").alias("n")), "passage-hot-cuts")
    strings = "cut binary, start int, first long, second long"
    again = cuts.mapInArrow(_strings, strings).groupBy("first", "second").agg(F.count(F.lit(1)).alias("c")).filter("c > 1")
    starts = cuts.filter("n = 1").mapInArrow(_strings, strings).join(again, ["first", "second"]).groupBy("cut").agg(
        F.collect_list("start").alias("starts"))
    return materialise(starts.mapInArrow(_joined, "cut binary, spans array<int>").unionByName(cuts.filter("n > 1").select(
        "cut", F.array(F.lit(0), F.octet_length("body")).alias("spans"))), "passage-hot-spans", last_reader_of=[cuts])


def _remove(batches: Iterator) -> Iterator:
    """Per text what is left of it and the removed spans."""
    import pyarrow as pa

    schema = pa.schema([("hash", pa.binary()), ("kept", pa.binary()), ("spans", pa.list_(pa.int32())), ("n_removed", pa.int64())])
    for batch in batches:
        for row in batch.to_pylist():
            data, spans, kept, end = row["text"].encode(), [], [], 0
            for a, b in sorted((part["start"] + x, part["start"] + y) for part in row["parts"]
                               for x, y in zip(part["spans"][::2], part["spans"][1::2])):
                if spans and a <= spans[-1]:
                    spans[-1] = max(spans[-1], b)
                else:
                    spans += [a, b]
            for a, b in zip(spans[::2], spans[1::2]):
                kept.append(data[end:a])
                end = b
            yield pa.RecordBatch.from_pylist([{"hash": row["hash"], "kept": b"".join([*kept, data[end:]]), "spans": spans,
                                               "n_removed": sum(spans[1::2]) - sum(spans[::2])}], schema=schema)


def repeated_passages(docs: DataFrame, text_col: str = "text", hot: int = HOT) -> DataFrame:
    """Per distinct text with repeated passages: ``hash`` (16 bytes, its MD5), ``kept`` (the remaining bytes),
    ``spans`` (bounds of the removed stretches, in bytes) and ``n_removed``.

    Strings of keys with more than ``hot`` runs are counted by Spark instead of compared in one task.
    """
    return _passages(docs, text_col, hot)[0]


def _passages(docs: DataFrame, text_col: str, hot: int) -> tuple[DataFrame, list[DataFrame]]:
    """The result of :func:`repeated_passages` and the written tables that it reads."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.unhex(F.md5(text)).alias("hash"), text.alias("text")).filter(F.octet_length("text") >= LENGTH)
    runs = materialise(rows.mapInArrow(_runs, "hash binary, key long, start int, stop int, twice boolean"), "passage-runs")
    shared = materialise(runs.groupBy("key").agg(F.count(F.lit(1)).alias("c"), F.max("twice").alias("twice")).filter(
        "c > 1 or twice").select("key", (F.col("c") > hot).alias("hot")), "passage-keys")
    any_hot = not shared.filter("hot").isEmpty()
    wanted = runs.join(shared, "key").groupBy("hash").agg(F.collect_set(F.struct("start", "stop", "key", "hot")).alias("runs"))
    texts = materialise(rows.groupBy("hash").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("n")).join(
        wanted, "hash"), "passage-texts", last_reader_of=[runs, shared])

    def bodies(which: bool) -> DataFrame:
        return texts.withColumn("runs", F.filter("runs", lambda run: run["hot"] == which)).filter(F.size("runs") > 0).mapInArrow(
            _bodies, "key long, cut binary, body binary, n long")

    # One shuffle, by key: cuts are merged where they are compared.
    distinct = bodies(False).repartition("key").groupBy("key", "cut").agg(F.first("body").alias("body"), F.sum("n").alias("n"))
    found = [materialise(distinct.sortWithinPartitions("key").mapInArrow(_compare, "cut binary, spans array<int>"), "passage-spans")]
    if any_hot:
        found.append(_counted_spans(bodies(True)))
    spans = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    parts = texts.mapInArrow(_places, "hash binary, start int, cut binary").join(spans, "cut").groupBy("hash").agg(
        F.collect_list(F.struct("start", "spans")).alias("parts"))
    return texts.select("hash", "text").join(parts, "hash").mapInArrow(
        _remove, "hash binary, kept binary, spans array<int>, n_removed long"), [texts, *found]


def removal_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hot: int = HOT) -> DataFrame:
    """Per row of ``docs``: its id, bytes, removed bytes, number of removed stretches, and hash of what is left."""
    passages, read = _passages(docs, text_col, hot)
    found = materialise(passages.select(
        "hash", "n_removed", (F.size("spans") / 2).cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("left")),
        "passage-digests", last_reader_of=read)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), F.unhex(F.md5(text)).alias("hash"), F.octet_length(text).cast(
        "bigint").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    return rows.join(found, "hash", "left").select(
        F.col("_id").alias(id_col), "n_bytes", F.coalesce("n_removed", F.lit(0).cast("bigint")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("bigint")).alias("n_spans"), F.coalesce("left", "whole").alias("kept_sha256"))

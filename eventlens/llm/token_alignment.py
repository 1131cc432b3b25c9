"""Alignment of two tokenizers over the same texts: a byte-level BPE (A) and a SentencePiece model with byte fallback (B).

Both put a space before a text and cut it into tokens. Where a token of A and one
of B end at the same byte, a group closes; tokens whose bytes overlap are linked.
Finding both is one merge of two sorted lists of ends. The merge is cut into
pieces of equal work: on each diagonal of the grid that the lists span, a binary
search finds where the merge crosses it, so pieces don't wait for each other and
a text without spaces takes no more memory than many short ones. A group that
runs over the edge of a piece is put together from the pieces' closings.

Neither tokenizer joins what comes before a space to the space when the sign
before it is no white space. Texts are therefore cut there, and each different
stretch of a block is encoded and aligned once.

How often two ids are linked is counted over the whole corpus, in documents. The
most frequent pairs, up to ``FREQUENT``, are sent to the tasks; links of rarer
pairs get their counts by a join.

Texts that are missing, empty, or that a tokenizer doesn't keep byte for byte
have no tokens: zeros and an empty ``groups``.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from eventlens.llm.storage import materialise
from eventlens.llm.text_blocks import kept_by_worker, text_runs

#: Pairs of ids sent to every task, 16 bytes each.
FREQUENT = 1 << 20
#: Stretches that a worker keeps aligned before it starts anew.
STRETCHES = 400_000
#: Steps of the merge in one piece.
PIECE_STEPS = 1 << 16
#: Rows whose links are looked up at once.
LOOKED_UP = 512
UNEVEN_GAP = re.compile(r"\s ")
STRETCH_EDGE = re.compile(r"(?<=\S)(?= )")
#: A linked pair is one number: the id of A times 2 to this power, plus the id of B.
B_BITS = 20
SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def merge_crossings(a_ends: np.ndarray, b_ends: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge of two sorted lists stands after every ``steps`` steps: how many of A and of B are behind it.

    Of equal ends that of A comes first. All diagonals are searched at the same time.
    """
    total = len(a_ends) + len(b_ends)
    diagonal = np.append(np.arange(0, total, steps), total)
    low, high = np.maximum(0, diagonal - len(b_ends)), np.minimum(diagonal, len(a_ends))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        other = np.clip(diagonal - middle - 1, 0, max(0, len(b_ends) - 1))
        further = open_ & (a_ends[np.minimum(middle, len(a_ends) - 1)] <= b_ends[other])
        low = np.where(further, middle + 1, low)
        high = np.where(open_ & ~further, middle, high)
    return low, diagonal - low


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, ...]:
    """Overlaps and common ends of two ways to cut the same bytes.

    Returns the tokens of A and of B of every overlapping pair, then how many tokens of A and of B lie
    before each common end. Each different end closes exactly one overlap.
    """
    found: list[list[np.ndarray]] = [[], [], [], []]
    at_a, at_b = merge_crossings(a_ends, b_ends, steps)
    for a, a_to, b, b_to in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:]):
        own_a, own_b = a_ends[a:a_to], b_ends[b:b_to]
        passed = a + np.searchsorted(own_a, own_b, side="right")  # tokens of A that end at or before each end of B
        common = (passed > 0) & (a_ends[np.maximum(passed, 1) - 1] == own_b)
        alone = np.flatnonzero(~common)
        found[0] += [np.arange(a, a_to), passed[alone]]
        found[1] += [b + np.searchsorted(own_b, own_a, side="left"), b + alone]
        found[2].append(passed[common])
        found[3].append(b + np.flatnonzero(common) + 1)
    return tuple(np.concatenate(part) if part else np.zeros(0, np.int64) for part in found)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the entries of a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + k): byte for k, byte in enumerate(rest)}


def piece_bytes(piece: str) -> bytes:
    """The bytes a piece stands for: ``<0x0A>`` one byte, the sign U+2581 a space."""
    if re.fullmatch(r"<0x[0-9A-F]{2}>", piece):
        return bytes((int(piece[3:5], 16),))
    return piece.replace("▁", " ").encode()


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one range after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


@dataclass
class Aligned:
    """Stretches one after the other: sums, validity, links with their bounds, groups."""

    sums: np.ndarray
    valid: np.ndarray
    links: np.ndarray
    bounds: np.ndarray
    groups: list[str]

    def plus(self, more: Aligned) -> Aligned:
        return Aligned(np.concatenate([self.sums, more.sums]), np.concatenate([self.valid, more.valid]),
                       np.concatenate([self.links, more.links]),
                       np.concatenate([self.bounds, self.bounds[-1] + more.bounds[1:]]), self.groups + more.groups)


class Aligner:
    """Encodes stretches with both tokenizers and aligns them; keeps the recent ones."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes, limit: int = STRETCHES) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.limit = limit
        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        entries = {k: entry for entry, k in self.a.get_vocab(with_added_tokens=True).items()}
        self.a_bytes = [bytes(letters.get(c, 0x3F) for c in entries.get(k, "")) for k in range(max(entries) + 1)]
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the pieces of this model run on over spaces, so texts can't be cut there")
        self.b_bytes = [piece_bytes(piece) for piece in pieces]
        self.space = self.b.piece_to_id("▁")
        self.a_sizes, self.b_sizes = (np.array([*map(len, t)], np.int64) for t in (self.a_bytes, self.b_bytes))
        self.names = [np.array([f"{k}{mark}" for k in range(max(len(self.a_bytes), len(pieces)))], object)
                      for mark in ",|;"]
        self.forget()

    def forget(self) -> None:
        none = np.zeros(0, np.int64)
        self.known: dict[str, int] = {}
        self.table = Aligned(np.zeros((0, 4), np.int64), np.zeros(0, bool), none, np.zeros(1, np.int64), [])

    @staticmethod
    def kept_whole(stretches: list[str], ids: list[list[int]], token_bytes: list[bytes]) -> np.ndarray:
        """For which stretches the tokens' bytes are those of the stretch and the space before it."""
        wanted = [f" {s}".encode() for s in stretches]
        got = [b"".join([token_bytes[k] for k in each]) for each in ids]
        return np.fromiter(map(eq, wanted, got), bool, len(wanted))

    def align(self, stretches: list[str]) -> Aligned:
        """Align stretches given without their leading space."""
        a_ids = [found.ids for found in self.a.encode_batch_fast([" " + s for s in stretches], add_special_tokens=False)]
        b_ids = [ids or [self.space] for ids in self.b.encode(stretches, num_threads=1)]
        valid = self.kept_whole(stretches, a_ids, self.a_bytes) & self.kept_whole(stretches, b_ids, self.b_bytes)
        for k in np.flatnonzero(~valid).tolist():
            a_ids[k] = b_ids[k] = []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        link_a, link_b, cut_a, cut_b = merge_ends(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        order = np.argsort(link_a, kind="stable")
        last_a, last_b = np.cumsum(n_a), np.cumsum(n_b)
        count = lambda cuts, ends: np.diff(np.searchsorted(cuts, ends, side="right"), prepend=0)
        n_links = count(link_a[order] + 1, last_a)
        # Every group lists its tokens of A, then those of B.
        names = np.empty(len(a) + len(b), object)
        comma, bar, end = self.names
        a_text, b_text = comma[a], comma[b]
        a_text[cut_a - 1], b_text[cut_b - 1] = bar[a[cut_a - 1]], end[b[cut_b - 1]]
        size_a, size_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
        names[np.arange(len(a)) + np.repeat(cut_b - size_b, size_a)] = a_text
        names[np.arange(len(b)) + np.repeat(cut_a, size_b)] = b_text
        names, bounds = names.tolist(), np.append(0, last_a + last_b).tolist()
        return Aligned(np.stack([n_a, n_b, count(cut_a, last_a), n_links], axis=1), valid,
                       a[link_a[order]] << B_BITS | b[link_b[order]], np.append(0, np.cumsum(n_links)),
                       ["".join(names[i:j]) for i, j in zip(bounds, bounds[1:])])

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per stretch of the texts its row in ``table``, and the bounds of the texts in them."""
        if len(self.known) >= self.limit:
            self.forget()
        cut, bounds = [], [0]
        for text in texts:
            if text:
                text = " " + text
                cut += [s[1:] for s in STRETCH_EDGE.split(text)] if UNEVEN_GAP.search(text) else text.split(" ")[1:]
            bounds.append(len(cut))
        rows = [*map(self.known.get, cut)]
        if None in rows:
            new = [*dict.fromkeys(s for s, row in zip(cut, rows) if row is None)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.table = self.table.plus(self.align(new))
            rows = [*map(self.known.__getitem__, cut)]
        return np.array(rows, np.int64), np.array(bounds)

    def whole_texts(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which texts both tokenizers keep byte for byte."""
        return np.diff(np.append(0, np.cumsum(~self.table.valid[rows]))[bounds]) == 0


class TokenizerFiles:
    """The files of both tokenizers as the session's own machine has them; tasks get them by broadcast."""

    def __init__(self, docs: DataFrame, byte_vocabulary: str, piece_model: str) -> None:
        with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
            files = a.read(), b.read()
        self.name = hashlib.sha256(files[0].encode() + files[1]).hexdigest()
        self.files = docs.sparkSession.sparkContext.broadcast(files)

    def aligner(self) -> Aligner:
        """The aligner of this Python process."""
        return kept_by_worker(f"aligner {self.name}", lambda: Aligner(*self.files.value))


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of equal keys added up."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def document_links(table: Aligned, rows: np.ndarray, bounds: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different pairs of ids linked in each text, how often each is there, and the bounds of the texts in them.

    ``rows`` are the texts' stretches in ``table``; only texts in ``whole`` have links.
    """
    text, n = np.repeat(np.arange(len(whole)), np.diff(bounds)), len(table.sums) + 1
    kept = whole[text]
    once, times = np.unique(text[kept] * n + rows[kept], return_counts=True)
    text, row = np.divmod(once, n)
    counts = table.bounds[row + 1] - table.bounds[row]
    links = table.links[ranges(table.bounds[row], counts)]
    bits = int(links.max(initial=0)).bit_length()
    keys, times = _added([np.repeat(text, counts) << bits | links], [np.repeat(times, counts)])
    return keys & (1 << bits) - 1, times, np.searchsorted(keys >> bits, np.arange(len(whole) + 1))


def align_texts(docs: DataFrame, files: TokenizerFiles, text_col: str = "text") -> DataFrame:
    """``docs`` with the first sums of ``SUMS``, ``groups``, and the different links ``_links`` with their ``_times``.

    ``groups`` reads ``a1,a2|b1;a3|b2``: the ids of A and of B in each group.
    """
    sums = SUMS[:4]

    def align(batches: Iterator) -> Iterator:
        import pyarrow as pa

        aligner = files.aligner()
        for batch in batches:
            first = 0
            for run in text_runs(batch.column(text_col)):
                rows, bounds = aligner.numbers(run)
                table, whole = aligner.table, aligner.whole_texts(rows, bounds)
                total = np.concatenate([np.zeros((1, len(sums)), np.int64), np.cumsum(table.sums[rows], axis=0)])
                total = np.diff(total[bounds], axis=0) * whole[:, None]
                links, times, ends = document_links(table, rows, bounds, whole)
                ends = pa.array(ends.astype(np.int32))
                names, rows = table.groups, rows.tolist()
                groups = ["".join([names[k] for k in rows[i:j]])[:-1] if ok else ""
                          for i, j, ok in zip(bounds.tolist(), bounds[1:].tolist(), whole.tolist())]
                part = batch.slice(first, len(run))
                first += len(run)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *(pa.array(total[:, k].copy()) for k in range(len(sums))),
                     pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, pa.array(links)),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))],
                    [*kept, *sums, "groups", "_links", "_times"])

    rows = docs.drop(*(c for c in (*SUMS, "groups", "rare_links", "_links", "_times") if c != text_col))
    kept = rows.columns
    schema = StructType([*rows.schema.fields, *(StructField(c, LongType()) for c in sums), StructField("groups", StringType()),
                         StructField("_links", ArrayType(LongType())), StructField("_times", ArrayType(IntegerType()))])
    return rows.mapInArrow(align, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Per linked pair of ids (``link``) the documents that hold it (``n``) and whether no pair of its A id has more."""
    links = materialise(aligned.select(F.explode("_links").alias("link")).groupBy("link").agg(
        F.count(F.lit(1)).alias("n")), "token-links")
    a_id = F.shiftright("link", B_BITS)
    # One row per id of A: the vocabulary bounds it.
    most = links.groupBy(a_id.alias("_a")).agg(F.max("n").alias("_most"))
    return links.join(F.broadcast(most), a_id == F.col("_a")).select("link", "n", (F.col("n") == F.col("_most")).alias("best"))


def frequent_floor(links: DataFrame, most: int) -> tuple[int, bool]:
    """The least power of two such that at most ``most`` pairs have that count or more, and whether any have less."""
    power = F.length(F.bin("n")) - 1
    sizes = dict(links.groupBy(power.alias("p")).agg(F.count(F.lit(1))).collect())  # 63 rows at most
    kept, floor = 0, max(sizes, default=0) + 1
    while floor and kept + sizes.get(floor - 1, 0) <= most:
        floor -= 1
        kept += sizes.get(floor, 0)
    return 1 << floor, any(p < floor for p in sizes)


def add_frequent_links(aligned: DataFrame, links: DataFrame, frequent: int = FREQUENT) -> tuple[DataFrame, bool]:
    """``aligned`` with ``n_best``, ``count_sum`` and ``rare_links`` for its links; and whether there are rare links.

    The sums leave out the links in ``rare_links``, whose counts ``add_rare_links`` adds.
    """
    floor, rare = frequent_floor(links, frequent)
    known = links.filter(F.col("n") >= floor).toArrow()
    order = np.argsort(known["link"].to_numpy())
    shared = aligned.sparkSession.sparkContext.broadcast((
        known["link"].to_numpy()[order], known["n"].to_numpy()[order],
        known["best"].to_numpy(zero_copy_only=False)[order]))

    def look_up(batches: Iterator) -> Iterator:
        import pyarrow as pa

        table, n, best = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, LOOKED_UP):
                part = batch.slice(first, LOOKED_UP)
                held, times = part.column("_links"), part.column("_times").flatten().to_numpy().astype(np.int64)
                bounds = np.append(0, np.cumsum(held.value_lengths().to_numpy()))
                held = held.flatten().to_numpy()
                at = np.minimum(np.searchsorted(table, held), max(0, len(table) - 1))
                hit = table[at] == held if len(table) else np.zeros(len(held), bool)
                found = np.zeros((len(held) + 1, 3), np.int64)
                found[1:, 2] = np.where(hit, 0, times)
                found[1:][hit, :2] = np.stack([best[at[hit]], n[at[hit]]], axis=1) * times[hit, None]
                sums = np.diff(np.cumsum(found, axis=0)[bounds], axis=0)
                ends = np.append(0, np.cumsum(sums[:, 2])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.repeat(held[~hit], times[~hit])))],
                    [*kept, *SUMS[4:], "rare_links"])

    kept = [c for c in aligned.columns if c not in ("_links", "_times")]
    schema = StructType([*aligned.select(kept).schema.fields, *(StructField(c, LongType()) for c in SUMS[4:]),
                         StructField("rare_links", ArrayType(LongType()))])
    return aligned.mapInArrow(look_up, schema), rare


def add_rare_links(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add to ``n_best`` and ``count_sum`` what the links in ``rare_links`` count."""
    rows = materialise(rows.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    held = rows.select("_row", F.explode("rare_links").alias("link")).groupBy("_row", "link").agg(
        F.count(F.lit(1)).alias("_times"))
    more = held.join(links, "link").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("_times")).otherwise(0)).alias("_best"),
        F.sum(F.col("n") * F.col("_times")).alias("_sum"))
    return rows.join(more, "_row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)),
        "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}).drop("_row", "_best", "_sum")


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_model: str, text_col: str = "text",
                    of_groups: Callable = lambda groups: groups, frequent: int = FREQUENT) -> DataFrame:
    """``docs`` without ``text_col``, with the sums of ``SUMS`` and ``groups``, or what ``of_groups`` makes of them.

    ``n_links`` counts overlapping tokens; ``count_sum`` adds up, over these links, how many documents of the
    corpus hold the same two ids linked, and ``n_best`` counts those for which no other B id is linked with
    their A id in more documents. Every row counts as a document, repeated ones too.
    """
    files = TokenizerFiles(docs, byte_vocabulary, piece_model)
    # Texts are encoded once; their links are kept until the whole corpus is counted.
    aligned = align_texts(docs, files, text_col).withColumn("groups", of_groups(F.col("groups"))).drop(text_col)
    kept = aligned.drop(*SUMS, "groups", "_links", "_times").columns
    aligned = materialise(aligned, "linked-texts")
    links = materialise(count_links(aligned), "counted-links")
    rows, rare = add_frequent_links(aligned, links, frequent)
    return (add_rare_links(rows, links) if rare else rows).select(*kept, *SUMS, "groups")

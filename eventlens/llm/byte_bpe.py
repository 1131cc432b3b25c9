"""Byte-level BPE: encoding by a lazily built transducer, decoding as a stream.

Merging byte pairs by rank gives the one division of a text into tokens in
which every two neighbours, merged on their own, stay as they are. So a text
can be read from left to right: for every prefix the last token is known. Where
a later token could still begin, and what tokens all these places agree on, is
a state; tokens on which they agree are final and are emitted. No state holds
more bytes than the longest token, and each transition is worked out once, when
it first occurs, and then looked up.

Texts are cut by a split pattern first and each piece is encoded by itself.
Tasks process batch by batch and keep bounded tables, so memory does not depend
on the corpus. Missing and empty texts have no tokens.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from eventlens.llm.text_blocks import StretchHasher, kept_by_worker, text_runs

#: How texts are cut before merging, as published with the rank files; ``piece_starts`` follows it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that a worker's table of pieces may take before it starts anew.
PIECE_BYTES = 24 << 20
#: Transitions that a worker keeps; a quarter as many later ones come and go, and after ``ROUNDS`` times of that all start anew.
TRANSITIONS, ROUNDS = 200_000, 50
#: Characters that are cut and encoded together.
BLOCK = 1 << 18
#: Bytes that an entry of a table takes besides its text and ids.
ENTRY = 180


def parse_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes and ranks from lines of 'base64 rank'."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Encodes byte strings by the merges that ``ranks`` stand for.

    A state is the longest run of last bytes that a later token may begin with,
    and for each place in it where one may begin, the token that ends there. It
    also says which token ends at the newest byte. The tokens of a piece are
    read off backwards from its end, so none is emitted before all that could
    change it is known; a piece bounds how far that reaches.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = TRANSITIONS) -> None:
        self.ranks, self.limit = ranks, limit
        prefixes = {token[:n] for token in ranks for n in range(1, len(token))}
        # The states refer to these copies instead of holding their own.
        self.tokens = {token: token for token in ranks}
        self.prefixes = {prefix: self.tokens.get(prefix, prefix) for prefix in prefixes}
        self._fit: dict[int, bool] = {}
        self._made: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._reset()

    def _reset(self) -> None:
        start = (b"", (b"",))
        self._states = [start]
        self._numbers = {start: 0}
        self._steps: dict[int, int] = {}
        self._later: dict[int, int] = {}  # transitions found after ``_steps`` was full, and the states before that
        self._settled, self._rounds = 0, 0
        self._tokens = array("q", [0])  # per state the rank of the token that ends there, times 65536, and its length

    def _make_room(self) -> None:
        """Keep the tables within their limits; only between two pieces, as states may lose their numbers."""
        if not self._settled and len(self._steps) >= self.limit:
            self._settled = len(self._states)
        if len(self._later) * 4 >= self.limit:
            for state in self._states[self._settled:]:
                del self._numbers[state]
            del self._states[self._settled:], self._tokens[self._settled:]
            self._later.clear()
            self._rounds += 1
            if self._rounds > ROUNDS:
                self._reset()

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge made ``token``; None for a single byte."""
        if token not in self._made:
            parts = [token[k:k + 1] for k in range(len(token))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(a + b, 1 << 60), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._made[token] = tuple(parts) if len(parts) == 2 else None
        return self._made[token]

    def fits(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` can follow ``before``: merging both together changes neither.

        The merges are undone, latest first. At each point the two tokens that
        touch must not be able to merge earlier than the merge undone last.
        """
        if not before:
            return True
        key = self.ranks[before] << 32 | self.ranks[token]
        if (fit := self._fit.get(key)) is None:
            if len(self._fit) >= self.limit:
                self._fit.clear()
            fit, bound, ranks = None, 1 << 60, self.ranks
            while fit is None and before:
                if ranks.get(before + token, 1 << 60) < bound:
                    fit = False
                elif len(before) > 1 and (len(token) == 1 or ranks[before] > ranks[token]):
                    bound, before = ranks[before], self._halves(before)[1]
                elif len(token) > 1:
                    bound, token = ranks[token] + 1, self._halves(token)[0]
                else:
                    fit = True
            self._fit[key] = fit = fit is not False
        return fit

    def _step(self, step: int) -> int:
        """Work out the state that ``step``, a state's number times 256 plus a byte, leads to."""
        recent, before = self._states[step >> 8]
        recent += bytes((step & 255,))
        n = len(recent)
        for k in range(n):
            token = recent[k:]
            if before[k] is not None and token in self.ranks and self.fits(before[k], token):
                break
        first = next((k for k in range(n) if recent[k:] in self.prefixes), n)
        state = (self.prefixes.get(recent[first:], b""), (
            *(before[k] if recent[k:] in self.prefixes else None for k in range(first, n)), self.tokens[token]))
        if (number := self._numbers.get(state)) is None:
            number = self._numbers[state] = len(self._states)
            self._states.append(state)
            self._tokens.append(self.ranks[token] << 16 | len(token))
        (self._later if self._settled else self._steps)[step] = number
        return number

    def encode(self, text: bytes) -> list[int]:
        self._make_room()
        state, path, steps, later = 0, [], self._steps, self._later
        for byte in text:
            step = state << 8 | byte
            state = steps.get(step) or later.get(step) or self._step(step)
            path.append(state)
        ids, at, tokens = [], len(path), self._tokens
        while at:
            token = tokens[path[at - 1]]
            ids.append(token >> 16)
            at -= token & 65535
        ids.reverse()
        return ids


def character_classes() -> np.ndarray:
    """Per code point 0 for white space, 1 for letters, 2 for numbers, 3 for the rest."""
    import regex

    table = np.full(0x110000, 3, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        characters = "".join(map(chr, range(first, last)))
        for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
            for found in regex.finditer(pattern, characters):
                table[first + found.start():first + found.end()] = kind
    return table


def piece_starts(codes: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the pieces of ``SPLIT_PATTERN`` begin in texts that lie one after the other.

    ``codes`` are code points, ``offsets`` the bounds of the texts. Pieces are runs of one class, but
    the last white space before another run stands alone, or joins that run if it is a space, and an
    apostrophe takes the ending of a contraction.
    """
    n = len(codes)
    kind = classes[codes]
    first = np.zeros(n + 1, bool)  # where a text begins, and the end
    first[offsets] = True
    starts = first.copy()
    starts[1:n] |= kind[1:] != kind[:-1]
    gap = np.flatnonzero((kind[:-1] == 0) & (kind[1:] != 0) & ~first[1:n])
    starts[gap] = True
    starts[gap[codes[gap] == 0x20] + 1] = False
    quote = np.flatnonzero((codes == 0x27) & starts[:n])
    padded = np.concatenate([codes, np.zeros(2, codes.dtype)])
    one, two = padded[quote + 1], padded[quote + 2]
    free = ~first[quote + 1]
    short = free & np.isin(one, [ord(c) for c in "stmd"])
    long = free & ~first[np.minimum(quote + 2, n)] & (((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | (
        (one == ord("l")) & (two == ord("l"))))
    for ending, size in ((short, 1), (long, 2)):
        at = quote[ending]
        starts[at + 1] = False
        starts[at + 1 + size] = True
    return np.flatnonzero(starts[:n])


class BatchEncoder:
    """Encodes texts together: every distinct piece of a block goes through the transducer once."""

    def __init__(self, ranks: dict[bytes, int], limit: int = PIECE_BYTES) -> None:
        self.transducer, self.limit = Transducer(ranks), limit
        self.classes = character_classes()
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _piece(self, piece: str) -> bytes:
        """The ids of a piece as 32-bit numbers, which take less room than a list."""
        if (ids := self.known.get(piece)) is None:
            ids = array("i", self.transducer.encode(piece.encode())).tobytes()
            if len(piece) <= 64:
                if self.size >= self.limit:
                    self.known, self.size = {}, 0
                self.known[piece] = ids
                self.size += len(piece) + len(ids) + ENTRY
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the bounds of the texts in them."""
        joined = "".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = piece_starts(codes, offsets, self.classes)
        ends = np.append(starts[1:], len(codes))
        _, sample, group = np.unique(StretchHasher(codes)(starts, ends), return_index=True, return_inverse=True)
        # Pieces that share a hash must be equal: compare each with the first of its hash, letter by letter.
        sizes, first = ends - starts, sample[group]
        alike = bool((sizes[first] == sizes).all()) and bool((codes[
            np.arange(len(codes)) + np.repeat(starts[first] - starts, sizes)] == codes).all())
        if not alike:  # take all one by one
            sample = group = np.arange(len(starts))
        coded = [self._piece(joined[a:b]) for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        flat = np.frombuffer(b"".join(coded), np.int32)
        counts = sizes[group]
        filled = np.concatenate([[0], np.cumsum(counts)])
        source = np.arange(filled[-1]) + np.repeat((np.cumsum(sizes) - sizes)[group] - filled[:-1], counts)
        return flat[source], filled[np.searchsorted(starts, offsets)]


class Utf8Stream:
    """Turns chunks of bytes into text; a character that a chunk cuts waits for its remaining bytes."""

    def __init__(self) -> None:
        self.waiting = b""

    def feed(self, chunk: bytes) -> str:
        data = self.waiting + chunk
        whole = len(data)
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # the first byte of a character of 2, 3 or 4 bytes
                whole -= back if back < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4) else 0
                break
            if byte < 0x80:
                break
        self.waiting = data[whole:]
        return data[:whole].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.waiting = self.waiting.decode("utf-8", "replace"), b""
        return rest


def _ranks_text(ranks_path: str) -> str:
    """The rank file as the session's own machine has it; tasks get it by broadcast."""
    with open(ranks_path, encoding="ascii") as file:
        return file.read()


def decode_run(tokens: dict[int, bytes], ids: np.ndarray, bounds: np.ndarray, chunk: int = 8192) -> list[str]:
    """The texts whose ids lie one after the other, each decoded as a stream of chunks."""
    texts = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        stream = Utf8Stream()
        text = [stream.feed(b"".join(map(tokens.__getitem__, ids[k:min(k + chunk, last)].tolist())))
                for k in range(first, last, chunk)]
        texts.append("".join([*text, stream.close()]))
    return texts


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids",
                 decoded_col: str | None = None) -> DataFrame:
    """``docs`` with ``ids_col`` (array of int) added, or replaced, by the token ids of ``text_col``.

    ``decoded_col`` gets the text that these ids stand for, worked out in the same step.
    """
    lines = docs.sparkSession.sparkContext.broadcast(_ranks_text(ranks_path))

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = kept_by_worker(f"encoder {ranks_path}", lambda: BatchEncoder(parse_ranks(lines.value.split("\n"))))
        tokens = {rank: token for token, rank in encoder.transducer.ranks.items()} if decoded_col else {}
        for batch in batches:
            first = 0
            for run in text_runs(batch.column(text_col), BLOCK):
                ids, bounds = encoder.encode(run)
                rows = batch.slice(first, len(run))
                first += len(run)
                columns = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))]
                if decoded_col:
                    columns.append(pa.array(decode_run(tokens, ids, bounds), pa.string()))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *columns], [*kept, *new])

    fields = [StructField(ids_col, ArrayType(IntegerType()))]
    fields += [StructField(decoded_col, StringType())] if decoded_col else []
    new = [field.name for field in fields]
    kept = [c for c in docs.columns if c not in new]
    return docs.mapInArrow(encode, StructType([*(f for f in docs.schema.fields if f.name in kept), *fields]))


def decode_ids(rows: DataFrame, ranks_path: str, ids_col: str = "ids", text_col: str = "text",
               chunk: int = 8192) -> DataFrame:
    """``rows`` with ``text_col`` added, or replaced, by the text that ``ids_col`` stands for."""
    lines = rows.sparkSession.sparkContext.broadcast(_ranks_text(ranks_path))

    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        tokens = {rank: token for token, rank in parse_ranks(lines.value.split("\n")).items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column(ids_col).fill_null([])
                bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
                texts = decode_run(tokens, lists.flatten().to_numpy(zero_copy_only=False), bounds, chunk)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())],
                                                 [*kept, text_col])

    kept = [c for c in rows.columns if c != text_col]
    fields = [f for f in rows.schema.fields if f.name != text_col]
    return rows.mapInArrow(decode, StructType([*fields, StructField(text_col, StringType())]))


def encoding_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, number of tokens, and hashes of the ids and of the text that they decode to."""
    encoded = encode_texts(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), ranks_path,
                           "_text", "_ids", decoded_col="_decoded")
    return encoded.select(
        F.col("_id").alias(id_col), F.size("_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("_decoded", 256).alias("decoded_sha256"))

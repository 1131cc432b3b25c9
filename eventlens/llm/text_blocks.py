"""Hashing many pieces of text at once.

The texts of a batch lie one after the other in one array. Prefix sums of
``value * base ** position`` give the hash of any stretch from two of them, so
a million words cost a few array operations. Arithmetic wraps at 64 bits.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np

U = np.uint64
#: Odd numbers: the base of the polynomial and the factors of the final mixing.
BASE, MIX_A, MIX_B = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
#: Largest array for which powers are kept between blocks.
KEPT_POWERS = 1 << 21
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all of them."""
    x = (x ^ (x >> U(30))) * U(MIX_A)
    x = (x ^ (x >> U(27))) * U(MIX_B)
    return x ^ (x >> U(31))


def kept_by_worker(name: str, build: Callable[[], object]) -> object:
    """``build()``, called once per Python process: a worker keeps the object for its later tasks."""
    kept = sys.__dict__.setdefault("_eventlens_kept", {})
    if name not in kept:
        kept[name] = build()
    return kept[name]


class StretchHasher:
    """Hashes of stretches of one array of symbols (bytes or code points)."""

    def __init__(self, symbols: np.ndarray, seed: int = 0) -> None:
        n = len(symbols)
        base = BASE + 2 * seed
        self._down = self._powers(pow(base, -1, 1 << 64), n)
        values = mix(np.arange(256, dtype=U) + U(seed + 1))[symbols] if symbols.dtype == np.uint8 else (
            symbols.astype(U) + U(seed + 1)) * U(MIX_A)
        values *= self._powers(base, n)[:n]
        self._sums = np.zeros(n + 1, U)
        np.cumsum(values, out=self._sums[1:])

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        """``base`` to the powers 0 to n or further; the worker keeps those of the usual block sizes."""
        def build(size: int) -> np.ndarray:
            out = np.full(size + 1, base, U)
            out[0] = 1
            return np.multiply.accumulate(out, out=out)

        if n > KEPT_POWERS:
            return build(n)
        size = KEPT_POWERS if n > KEPT_POWERS // 2 else KEPT_POWERS // 2
        return kept_by_worker(f"{size} powers of {base}", lambda: build(size))

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal stretches; not mixed."""
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]

    def every(self, width: int) -> np.ndarray:
        """:meth:`raw` of all stretches of ``width`` symbols."""
        n = max(len(self._sums) - width, 0)
        return (self._sums[width:] - self._sums[:n]) * self._down[:n]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends) + (ends - starts).astype(U))


def byte_blocks(column, most: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into runs of whole texts of about ``most`` bytes.

    Gives (first row, bytes, offsets of the rows in them); missing texts are empty. A longer text forms a run of its own.
    """
    import pyarrow as pa

    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def text_runs(column, most: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts of an Arrow column, about ``most`` characters together; missing ones are empty."""
    run, size = [], 0
    for first in range(0, len(column), 64):
        for text in column.slice(first, 64).to_pylist():
            run.append(text or "")
            size += len(run[-1])
            if size >= most:
                yield run
                run, size = [], 0
    if run:
        yield run


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of all words, runs of bytes other than ASCII white space within one text."""
    inside = np.ones(256, bool)
    inside[list(SPACES)] = False
    inside = inside[data]
    edge = np.zeros(len(data) + 1, bool)  # where a text begins or ends
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1

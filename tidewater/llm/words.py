"""Words of Arrow text columns as numpy arrays: positions, hashes, and hashes of runs of words.

Text is handled as UTF-8 bytes.  Every separator is an ASCII character, and ASCII bytes never
occur inside a longer UTF-8 sequence, so splitting bytes splits characters correctly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer document is one block of its own.
BLOCK_BYTES = 4 << 20
#: For work that needs many bytes for each of the text.
SMALL_BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_SLICE_WORDS = 1 << 17

SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
#: Everything but space and the characters from tab to carriage return belongs to a word.
NON_SPACE = ~SPACES
_BYTES = np.arange(256)
#: Digits, lower-case letters and all characters beyond ASCII belong to a word.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the odd base and of its inverse modulo 2**64, extended when a longer run needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_powers = _Powers()


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, from prefix sums."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of some documents; document d has words ``first[d]`` to ``first[d + 1]`` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self.starts), np.uint64)
        for i in range(0, len(out), _SLICE_WORDS):
            s, e = self.starts[i : i + _SLICE_WORDS], self.ends[i : i + _SLICE_WORDS]
            out[i : i + len(s)] = _run_hashes(_BYTE_VALUES[self.data[s[0] : e[-1]]], s - s[0], e - s[0])
        return out

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(n, np.uint64)
    for i in range(0, n, _SLICE_WORDS):
        part = hashes[i : i + _SLICE_WORDS + length - 1]
        at = np.arange(len(part) - length + 1)
        out[i : i + len(at)] = _run_hashes(part, at, at + length)
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array and the offset of each document in it; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array, letters: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    """Words of every document: maximal runs of the bytes marked in ``letters``, A-Z lower-cased on request."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = letters[data]
    begins, closes = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = offsets[:-1][np.diff(offsets) > 0]
        begins[filled] = inside[filled]
        lasts = offsets[1:][np.diff(offsets) > 0] - 1
        closes[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``length`` words, lower-cased; of all its words, if it has fewer."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    runs = windows(hashes, length)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        n = b - a
        out.append(np.unique(runs[a : b - length + 1] if n >= length else windows(hashes[a:b], n) if n else hashes[:0]))
    return out


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, which bounds the memory of what follows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(text))[1][1:]
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # a Python worker goes on to other tasks

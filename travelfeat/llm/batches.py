"""Arrow batches of texts: bounded slices and word hashes computed for a whole slice at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of ``column``, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()  # a Python worker lives on after its task


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after another, and where each begins
    (one more entry at the end). A null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """What each byte value counts as inside a word: 0 for a separator, else its (lower-cased) code + 1."""
    table = np.arange(1, 257, dtype=np.uint16)
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


WHITE_SPACE = bytes([*range(9, 14), 32])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.concatenate([[0], np.random.default_rng(7).integers(1, 1 << 63, 256)]).astype(np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def sequence_hash(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes, order included."""
    count = max(0, len(words) - n + 1)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = mixed(total * _ODD + words[k:k + count])
    return total


@dataclass
class Words:
    """The words of several texts in order. ``first[i]:first[i + 1]`` are those of text i;
    ``start`` and ``end`` are byte positions in the buffer."""
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def prefix_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``n`` bytes of the words that have more than n; which words these are."""
        which = np.flatnonzero(self.end - self.start > n)
        start = self.start[which]
        return mixed((self.sums[start + n] - self.sums[start]) * self.inverse[start] + np.uint64(n)), which


def hash_words(buffer: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Find and hash all words of a buffer of texts.

    A word's hash is a polynomial of its bytes, taken from running sums over
    the whole buffer, so no Python code runs per word. Equal words have equal
    hashes wherever they stand.
    """
    n = len(buffer)
    coded = table[buffer]
    inside = np.zeros(n + 1, bool)
    inside[:n] = coded > 0
    begins = inside[:n].copy()
    begins[1:] &= ~inside[:n - 1] if n else inside[:0]
    edges = offsets[:-1][offsets[:-1] < n]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    stops = np.zeros(n + 1, bool)
    stops[1:] = inside[:n] & ~inside[1:]
    edges = offsets[(offsets > 0)]
    stops[edges] = inside[edges - 1]
    end = np.flatnonzero(stops)
    powers = np.full(n + 1, _ODD, np.uint64)
    inverse = np.full(n + 1, _INVERSE, np.uint64)
    powers[0] = inverse[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[coded] * powers[:n], out=sums[1:])
    return Words(mixed((sums[end] - sums[start]) * inverse[start]), start, end,
                 np.searchsorted(start, offsets), sums, inverse)

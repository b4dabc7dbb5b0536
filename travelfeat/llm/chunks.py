"""Tokenizing whole texts by their distinct words."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from travelfeat.llm.batches import text_buffer


def _table(values: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_BLANK = _table([*range(9, 14), 32])
# A byte of the first kind after one of the second ends a white space character of two or three bytes.
_LAST_OF_WIDE = _table([0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF, *range(0x80, 0x8B)])
_BEFORE_LAST = _table([0xC2, 0x80, 0x81, 0x9A])
_CONTROL = _table(range(28, 32))  # white space for some libraries
_LETTER = _table([*range(65, 91), *range(97, 123)])
_MARK = _table(set(range(33, 127)) - set(range(65, 91)) - set(range(97, 123)))


def chunk_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the texts of a UTF-8 buffer can be cut without changing their tokens.

    The usual split pattern of byte-level BPE ends a token where white space
    follows a visible character, and where an ASCII mark or digit follows an
    ASCII letter. Each such place begins a chunk, as each text does.
    """
    at = np.flatnonzero(_BLANK[raw])
    at = at[at > 0]
    before, second = raw[at - 1], raw[np.maximum(at - 2, 0)]
    wide = _LAST_OF_WIDE[before] & _BEFORE_LAST[second]
    begins = np.zeros(len(raw) + 1, bool)
    begins[1:-1] = _MARK[raw[1:]] & _LETTER[raw[:-1]]
    begins[at[~(_BLANK[before] | _CONTROL[before] | wide)]] = True
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + size]`` one after another."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class ChunkEncoder:
    """Encodes texts with ``encode_many`` (strings to ids), which sees each new chunk once.

    Ids are little-endian unsigned 32-bit integers throughout. Arrow finds the
    distinct chunks of a batch, so Python code runs per distinct chunk, not
    per word. Chunks stay in memory between calls, in about ``remembered`` bytes.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable[bytes]], remembered: int = 200 << 20):
        self.encode_many, self.remembered = encode_many, remembered
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's begin (one more entry at the end).

        A null has none.
        """
        raw, offsets = text_buffer(texts)
        starts = chunk_starts(raw, offsets)
        chunks = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(raw)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(raw)))
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [chunk for chunk in distinct if chunk not in self.known]
        self.known.update(zip(new, self.encode_many(new), strict=True))
        ids = [self.known[chunk] for chunk in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        which = coded.indices.to_numpy()
        counts = sizes[which]
        out = gather(np.frombuffer(b"".join(ids), "<u4"), (np.cumsum(sizes) - sizes)[which], counts)
        self.size += sum(map(len, new)) + 200 * len(new)
        if self.size > self.remembered:
            self.known, self.size = {}, 0
        return out, np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]


def binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column whose values are the stretches of ``data`` between ``starts``."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts) - 1, [
        None, pa.py_buffer((starts * data.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])

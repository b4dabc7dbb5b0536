"""Fill-in-the-middle training texts: documents cut in three, with the middle part moved to the end.

Texts are cut between code points without decoding them. The UTF-8 bytes of a
batch are viewed as 64-bit words, and word arithmetic marks each byte that
ends a code point. Marks are counted per word; a cut is found by searching the
running counts for its word, and then inside that word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelfeat.llm.batches import slices, text_buffer

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_EACH = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)


class CodePoints:
    """Counts and finds code points in a UTF-8 buffer."""

    def __init__(self, raw: np.ndarray):
        words = np.zeros(len(raw) // 8 + 1, "<u8")
        words.view(np.uint8)[:len(raw)] = raw
        # A byte begins a code point unless its two top bits are 10; the byte before it ends one.
        begins = ~((words >> np.uint64(7)) & ~(words >> np.uint64(6))) & _EACH
        following = np.append(begins[1:], np.uint64(1))
        self.ends = (begins >> np.uint64(8)) | (following << np.uint64(56))
        self.until = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many code points end before each byte position ``at``."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        low = self.ends[word] & ((np.uint64(1) << (np.uint64(8) * byte)) - np.uint64(1))
        return self.until[word] - np.bitwise_count(self.ends[word]) + np.bitwise_count(low)

    def position(self, count: np.ndarray) -> np.ndarray:
        """The byte position right after the first ``count`` code points."""
        word = np.searchsorted(self.until, count)
        marks = self.ends[word]
        rank = (count - self.until[word] + np.bitwise_count(marks)).astype(np.uint64)
        # Byte i of the product counts the marks up to byte i; those bytes below the rank come before the cut.
        reached = ((marks * _EACH | _TOPS) - rank * _EACH) & _TOPS
        return np.where(count > 0, 8 * word + 8 - np.bitwise_count(reached) + 1, 0)


def draws(key: object, seed: int) -> np.ndarray:
    """Four 32-bit numbers that depend on the seed and the key's text alone."""
    text = f"{seed}:{'' if key is None else key}"
    return np.frombuffer(hashlib.sha256(text.encode()).digest()[:16], ">u4").astype(np.int64)


def arrange(prefix: bytes, middle: bytes, suffix: bytes, form: str) -> bytes:
    """The parts in training order: ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle)."""
    if form == "psm":
        return b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])
    return b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Every row's ``key``, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Two cuts are drawn for each document, any place and equal ones included.
    ``plain_percent`` of the documents stay as they are, as do empty texts,
    nulls (empty too) and texts that hold one of the markers; of the rest
    ``spm_percent`` begin with the suffix. The draws depend on ``seed`` and the
    key alone, so repeated rows are treated alike. A plain row has no part
    lengths. Other columns are not looked at.
    """
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            raw, offsets = text_buffer(batch.column("text"))
            points = CodePoints(raw)
            done = points.before(offsets)
            n = np.diff(done)
            drawn = np.array([draws(k, seed) for k in batch.column("key").to_pylist()]).reshape(-1, 4)
            cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
            places = points.position(done[:-1, None] + cuts)
            data, forms, outputs = raw.tobytes(), [], []
            for begin, (first, second), end, (choice, order) in zip(
                    offsets[:-1].tolist(), places.tolist(), offsets[1:].tolist(), (drawn[:, 2:] % 100).tolist()):
                whole = data[begin:end]
                if not whole or choice >= 100 - plain_percent or any(m in whole for m in (PREFIX, SUFFIX, MIDDLE)):
                    forms.append("plain")
                    outputs.append(whole)
                else:
                    forms.append("spm" if order < spm_percent else "psm")
                    outputs.append(arrange(data[begin:first], data[first:second], data[second:end], forms[-1]))
            plain = np.array([form == "plain" for form in forms], bool)
            yield pa.record_batch({
                "key": batch.column("key"), "n": pa.array(n), "form": pa.array(forms, pa.string()),
                "prefix_chars": pa.array(cuts[:, 0], mask=plain), "middle_chars": pa.array(cuts[:, 1] - cuts[:, 0], mask=plain),
                "output": pa.array(outputs, pa.binary()).cast(pa.string())})

    return (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
            .mapInArrow(cut, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
            .withColumnRenamed("key", key))


def restored(output: Column, form: Column) -> Column:
    """The document's text, put together again from a training text and its form."""
    parts = F.split(output, "<[PSM]>", -1)
    first, second, middle = (F.get(parts, k) for k in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))

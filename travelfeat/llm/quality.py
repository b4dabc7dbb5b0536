"""Text quality by logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelfeat.llm.batches import WHITE_SPACE, Words, byte_table, hash_words, sequence_hash, slices, text_buffer
from travelfeat.llm.linear import ftrl_weights, sigmoid

SIZE = 1 << 18
SCALE = 10.0

# A word's form is the set of character kinds in it: lower case, upper case, digit, beyond ASCII,
# and each punctuation mark by itself.
_KIND = np.array([1 << (0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 + b % 60)
                  if b < 128 else 1 for b in range(256)], np.uint64)


def features(buffer: np.ndarray, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed feature numbers (1 .. SIZE - 1) and the text of each: words, forms, and pairs of both.

    A word that repeats the one before gives the same pair whatever it is.
    """
    if not len(words.start):
        return
    forms = np.bitwise_or.reduceat(_KIND[buffer[:words.end[-1]]] * _inside(words), words.start)
    owner = words.owner()
    for salt, n, values in ((1, 1, words.hashes), (2, 1, forms), (3, 2, words.hashes), (4, 2, forms)):
        runs = sequence_hash(values, n)
        if salt == 3:
            runs[values[1:] == values[:-1]] = 0
        same = owner[:len(runs)] == owner[n - 1:]
        yield ((runs + np.uint64(salt * 7919)) % np.uint64(SIZE - 1)).astype(np.int64)[same] + 1, owner[:len(runs)][same]


def _inside(words: Words) -> np.ndarray:
    """1 for each byte of a word, 0 between words."""
    edges = np.zeros(words.end[-1] + 1, np.int8)
    edges[words.start] += 1
    edges[words.end] -= 1
    return np.cumsum(edges[:-1], dtype=np.int8).astype(np.uint64)


def _read(column: pa.Array) -> tuple[np.ndarray, Words]:
    buffer, offsets = text_buffer(column)
    return buffer, hash_words(buffer, offsets, byte_table(WHITE_SPACE))


def train(sample: DataFrame) -> np.ndarray:
    """Weights learnt from ``text`` and ``label`` (0 or 1) of a bounded sample."""
    rows = sample.toArrow().combine_chunks().to_batches()
    examples, targets = [], []
    for batch in slices(iter(rows), "text"):
        buffer, words = _read(batch.column("text"))
        found = [*features(buffer, words)]
        at = np.concatenate([np.zeros(0, np.int64), *(f for f, _ in found)])
        owner = np.concatenate([np.zeros(0, np.int64), *(o for _, o in found)])
        order = np.argsort(owner, kind="stable")
        for own in np.split(at[order], np.searchsorted(owner[order], np.arange(1, batch.num_rows))):
            numbers, counts = np.unique(own, return_counts=True)
            examples.append((np.append(0, numbers), np.append(1.0, SCALE * counts / max(1, len(own)))))
        targets += batch.column("label").to_pylist()
    return ftrl_weights(examples, np.array(targets, float), SIZE)


def score(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` of every row: the probability of label 1, from the whole text.

    A null or empty text gets the score of a text without features. Repeated
    rows stay; other columns are not looked at.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in slices(batches, "text"):
            buffer, words = _read(batch.column("text"))
            total, count = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for at, owner in features(buffer, words):
                total += np.bincount(owner, w[at], batch.num_rows)
                count += np.bincount(owner, minlength=batch.num_rows)
            yield pa.record_batch({"key": batch.column("key"),
                                   "score": sigmoid(w[0] + SCALE * total / np.maximum(count, 1))})

    return (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
            .mapInArrow(scored, f"key {kind}, score double").withColumnRenamed("key", key))

"""Language of a text by a small convolutional network over its bytes, trained and applied with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelfeat.llm.batches import slices, text_buffer

WINDOW = 256  # bytes that the network sees at once
WIDTHS = (2, 3, 4)  # bytes under a filter
FILTERS = 16  # of each width
UNKNOWN = "und"

# A-Z count as a-z.
_PLAIN = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class ByteNetwork:
    """Filters of several widths slide over a window of bytes; the strongest answer of each goes to a softmax.

    ``taps[byte]`` holds what the byte adds to every filter at every place under
    it, so a convolution is a table look-up and a few sums.
    """
    languages: list[str]
    taps: np.ndarray  # 256 x (sum of widths x filters)
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        n, pooled = sum(WIDTHS) * FILTERS, len(WIDTHS) * FILTERS
        return cls(languages, rng.normal(0, 0.3, (256, n)).astype(np.float32), np.zeros(pooled, np.float32),
                   rng.normal(0, 0.1, (pooled, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def convolved(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, the filters' answers: windows x places x filters."""
        looked_up, at = self.taps[windows], 0
        for width in WIDTHS:
            places = windows.shape[1] - width + 1
            total = looked_up[:, :places, at:at + FILTERS].copy()
            for k in range(1, width):
                total += looked_up[:, k:k + places, at + k * FILTERS:at + (k + 1) * FILTERS]
            yield total
            at += width * FILTERS

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        out = np.maximum(pooled + self.bias, 0) @ self.weights + self.offset
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window, 32 windows at a time."""
        parts = [self.probabilities(np.concatenate([c.max(axis=1) for c in self.convolved(windows[k:k + 32])], axis=1))
                 for k in range(0, len(windows), 32)]
        return np.concatenate([np.zeros((0, len(self.languages)), np.float32), *parts])

    def learn(self, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradients of the cross-entropy, in the order of ``parameters``."""
        answers = list(self.convolved(windows))
        places = np.concatenate([a.argmax(axis=1) for a in answers], axis=1)
        pooled = np.concatenate([a.max(axis=1) for a in answers], axis=1)
        error = self.probabilities(pooled)
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        active = np.maximum(pooled + self.bias, 0)
        back = (error @ self.weights.T) * (active > 0)
        taps, at = np.zeros_like(self.taps), 0
        for w, width in enumerate(WIDTHS):
            own = slice(w * FILTERS, (w + 1) * FILTERS)
            for k in range(width):
                read = windows[np.arange(len(windows))[:, None], places[:, own] + k]
                np.add.at(taps, (read, at + np.arange(FILTERS)), back[:, own])
                at += FILTERS
        return [taps, back.sum(axis=0), active.T @ error, error.sum(axis=0)]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.taps, self.bias, self.weights, self.offset]


def train(sample: DataFrame, steps: int = 700, batch: int = 64, rate: float = 0.01, seed: int = 5) -> ByteNetwork | None:
    """Fit a network on ``text`` and ``label`` (the language) of a bounded sample; None without labelled text.

    Each step draws languages evenly, then random stretches of their texts,
    some short, so that short texts are learnt too.
    """
    rows = [(r["text"].encode(), r["label"]) for r in sample.collect() if r["text"].strip()]
    if not rows:
        return None
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in rows})
    texts = [[np.frombuffer(t, np.uint8) for t, own in rows if own == language] for language in languages]
    network = ByteNetwork.new(languages, rng)
    mean, square = ([np.zeros_like(p) for p in network.parameters] for _ in range(2))
    for step in range(1, steps + 1):
        windows, target = np.zeros((batch, WINDOW), np.uint8), rng.integers(len(languages), size=batch)
        for row, language in zip(windows, target):
            text = texts[language][rng.integers(len(texts[language]))]
            size = min(len(text), int(rng.integers(12, WINDOW + 1)))
            start = int(rng.integers(len(text) - size + 1))
            row[:size] = _PLAIN[text[start:start + size]]
        for p, g, m, s in zip(network.parameters, network.learn(windows, target), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return network


def predict(docs: DataFrame, network: ByteNetwork | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``certainty`` of every row, from all windows of its whole text.

    The language has the highest probability on average over the text's
    bytes, which is the score. The certainty is the average of each window's
    own highest probability, so it is high too for a text in several known
    languages. A null text, or one without a letter, is ``und`` with 1 for
    both, and so is every text if there was nothing to learn from. Repeated
    rows stay; other columns are not looked at.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
                       F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in slices(batches, "text"):
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            best = np.full(batch.num_rows, UNKNOWN, object)
            score, certainty = np.ones(batch.num_rows), np.ones(batch.num_rows)
            if net is not None:
                buffer, offsets = text_buffer(batch.column("text"))
                buffer = _PLAIN[buffer]
                sizes = np.diff(offsets)
                count = -(-sizes // WINDOW)
                first = np.cumsum(count) - count
                owner = np.repeat(np.arange(len(sizes)), count)
                begin = offsets[owner] + (np.arange(len(owner)) - first[owner]) * WINDOW
                used = np.minimum(WINDOW, offsets[owner + 1] - begin)
                at = begin[:, None] + np.arange(WINDOW)
                windows = np.where(np.arange(WINDOW) < used[:, None], buffer[np.minimum(at, max(0, len(buffer) - 1))], 0) \
                    if len(owner) else np.zeros((0, WINDOW), np.uint8)
                weighted = net.predict(windows) * used[:, None]
                mean = np.stack([np.bincount(owner, w, len(sizes)) for w in weighted.T], axis=1) / np.maximum(sizes, 1)[:, None]
                known = letters & (sizes > 0)
                best[known] = np.array(net.languages, object)[mean[known].argmax(axis=1)]
                score[known] = np.clip(mean[known].max(axis=1), 0, 1)
                sure = np.bincount(owner, weighted.max(axis=1), len(sizes)) / np.maximum(sizes, 1)
                certainty[known] = np.clip(sure[known], 0, 1)
            yield pa.record_batch({"key": batch.column("key"), "lang_pred": pa.array(best, pa.string()), "score": score,
                                   "certainty": certainty})

    return (rows.mapInArrow(predicted, f"key {kind}, lang_pred string, score double, certainty double")
            .withColumnRenamed("key", key))

"""Toxic text by weak supervision: many simple voters, a model of how far to trust them, a linear classifier.

A voter looks for one word, or for words with one beginning, and votes
"toxic" if it finds any. Some voters come from a fixed word list, most are
read off labelled documents, so other languages and inflected forms are
covered. The label model weighs the votes; the classifier learns from its
verdicts and also knows words that no voter watches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelfeat.llm.batches import byte_table, hash_words, slices, text_buffer
from travelfeat.llm.linear import ftrl_weights, sigmoid

SIZE = 1 << 20
VOTERS = 400
SAME_VOICE = 0.5  # correlation from which voters share a vote
BEGINNINGS = (4, 5, 6, 8)  # bytes

# Common English insults.
INSULTS = ("bastard", "clown", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "ugly", "worthless")

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings (1 .. SIZE - 1), and the text of each."""
    buffer, offsets = text_buffer(column)
    words = hash_words(buffer, offsets, byte_table(_SEPARATORS))
    owner = words.owner()
    parts = [(words.hashes, owner)]
    for n in BEGINNINGS:
        hashes, which = words.prefix_hashes(n)
        parts.append((hashes + np.uint64(n), owner[which]))
    return (np.concatenate([h % np.uint64(SIZE - 1) for h, _ in parts]).astype(np.int64) + 1,
            np.concatenate([o for _, o in parts]))


def choose_voters(found: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features to watch: the word list's, and those that labelled toxic texts hold much more often.

    ``found`` and ``owner`` list each feature of each text once.
    """
    texts = np.bincount(found, minlength=SIZE)
    hits = np.bincount(found, toxic[owner], SIZE)
    share = max(toxic.mean(), 1e-9)
    lift = hits * np.log(np.maximum(hits, 1e-9) / np.maximum(texts * share, 1e-9))
    sure = np.flatnonzero((hits >= 5) & (hits > 0.95 * texts))
    listed, _ = features(pa.array([" ".join(INSULTS)]))
    exact = listed[:len(INSULTS)]
    return np.union1d(exact[texts[exact] > 0], sure[np.argsort(-lift[sure], kind="stable")[:VOTERS]])


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, given votes (texts x voters, 0 or 1).

    Expectation maximisation: from the present probabilities, how often each
    voter fires on toxic and on clean texts, and which voters fire together
    more than that explains; from these, new probabilities. Voters that say
    the same thing share one vote: each counts as one over the sum of its
    correlations. A voter that finds nothing abstains; one more votes where
    all others abstain. ``start`` holds first guesses.
    """
    if not votes.shape[1]:
        return np.full(len(votes), start.mean() if len(start) else 0.0)
    votes = np.column_stack([votes, ~votes.any(axis=1)]).astype(np.float32)
    p = start.astype(np.float32)
    for _ in range(rounds):
        on_toxic = (p @ votes + 0.1) / (p.sum() + 1)
        on_clean = ((1 - p) @ votes + 0.01) / ((1 - p).sum() + 1)
        rest = votes - np.outer(p, on_toxic) - np.outer(1 - p, on_clean)
        rest /= np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        together = rest.T @ rest
        np.fill_diagonal(together, 1)
        own = 1 / np.where(together > SAME_VOICE, together, 0).sum(axis=1)
        prior = np.log((p.sum() + 1) / ((1 - p).sum() + 1))
        p = sigmoid(prior + votes @ (own * np.log(on_toxic / on_clean))).astype(np.float32)
    return p


def train(sample: DataFrame) -> np.ndarray:
    """Classifier weights from ``text`` and ``label`` (1 toxic, 0 not) of a bounded sample; all 0 without a clean text."""
    found, owner, labels = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
    for batch in slices(iter(sample.toArrow().combine_chunks().to_batches()), "text"):
        at, text = features(batch.column("text"))
        pairs = np.unique(text * SIZE + at)
        found.append(pairs % SIZE)
        owner.append(pairs // SIZE + len(labels))
        labels += batch.column("label").to_pylist()
    found, owner, toxic = np.concatenate(found), np.concatenate(owner), np.array(labels, float)
    if toxic.all():
        return np.zeros(SIZE, np.float32)
    voters = choose_voters(found, owner, toxic)
    number = np.full(SIZE, -1)
    number[voters] = np.arange(len(voters))
    votes = np.zeros((len(toxic), len(voters)), np.float32)
    watched = number[found] >= 0
    votes[owner[watched], number[found[watched]]] = 1
    verdicts = label_model(votes, toxic)
    examples = [(np.append(0, own), np.ones(len(own) + 1))
                for own in np.split(found, np.searchsorted(owner, np.arange(1, len(toxic))))]
    return ftrl_weights(examples, verdicts, SIZE, epochs=5, rate=1.0, l1=4.0, l2=0.0)


def score(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` of every row: the probability that its whole text is toxic.

    Each word or beginning counts once a text. A null or empty text gets the
    score of a text without features. Repeated rows stay; other columns are
    not looked at.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in slices(batches, "text"):
            at, owner = features(batch.column("text"))
            counts = w[at] != 0
            pairs = np.unique(owner[counts] * SIZE + at[counts])
            total = np.bincount(pairs // SIZE, w[pairs % SIZE], batch.num_rows)
            yield pa.record_batch({"key": batch.column("key"), "score": sigmoid(w[0] + total)})

    return (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
            .mapInArrow(scored, f"key {kind}, score double").withColumnRenamed("key", key))

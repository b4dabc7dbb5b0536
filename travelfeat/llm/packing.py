"""Documents packed into training sequences next to documents that share their rare tokens.

Documents are tokenized once and brought into an order in which those with
common tokens come close. Runs of that order are the shards of a BM25 index.
In a shard, the document that opens a sequence looks up its best unused
neighbours, and these fill the sequence one after another. The last one is
cut where the sequence ends, and its rest opens the next sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelfeat.llm.batches import slices
from travelfeat.llm.chunks import binary_array
from travelfeat.llm.storage import staged
from travelfeat.llm.token_store import text_encoder, vocabulary_size

SHARD_BYTES = 4 << 20  # of ids in one shard of the index, unless a single document has more
QUERY_TOKENS = 32  # a document is looked up by its rarest tokens; common ones hardly change a BM25 score
K1, B = 1.2, 0.75


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, key: str, text: str) -> DataFrame:
    """``key``, ``ids`` (little-endian, 16 bits if the vocabulary allows it, else 32), ``n_tokens`` and ``order``.

    Documents are near each other by ``order`` if they have the same smallest
    hashes over all their tokens, the likelier the more tokens they share.
    """
    size = max(vocabulary_size(tokenizer_file), end_id + 1)
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        draw = np.random.default_rng(5)
        first, second = (draw.permutation(size) for _ in range(2))
        for batch in slices(batches, "text"):
            ids, starts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
            order = np.minimum.reduceat(first[ids], starts[:-1]) * size + np.minimum.reduceat(second[ids], starts[:-1])
            yield pa.record_batch({
                "key": batch.column("key"), "ids": binary_array(ids.astype(id_type(size)), starts),
                "n_tokens": pa.array(np.diff(starts)), "order": pa.array(order)})

    return (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
            .mapInArrow(encode, f"key {kind}, ids binary, n_tokens long, order long"))


def id_type(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


def _all_ids(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a binary column one after another, and where each row's begin."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return raw.view(kind), (offsets - offsets[0]) // np.dtype(kind).itemsize


def _token_counts(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token and document that has it: token, document, and how often. By token, then document."""
    rows = len(starts) - 1
    owner = np.repeat(np.arange(rows), np.diff(starts))
    pairs, often = np.unique(ids.astype(np.int64) * rows + owner, return_counts=True)
    return pairs // rows, pairs % rows, often


def documents_per_token(coded: DataFrame, size: int) -> np.ndarray:
    """In how many documents each token of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in slices(batches, "ids"):
            found += np.bincount(_token_counts(*_all_ids(batch.column("ids"), id_type(size)))[0], minlength=size)
        token = np.flatnonzero(found)
        yield pa.record_batch({"token": pa.array(token), "documents": pa.array(found[token])})

    counts = np.zeros(size, np.int64)
    rows = coded.select("ids").mapInArrow(count, "token long, documents long").groupBy("token").agg(F.sum("documents"))
    for token, documents in rows.collect():  # one row for each token of the vocabulary at most
        counts[token] = documents
    return counts


class Index:
    """BM25 postings of one shard, by token."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, rarity: np.ndarray, mean_length: float):
        token, self.document, often = _token_counts(ids, starts)
        self.rarity, self.documents = rarity, len(starts) - 1
        self.first = np.append(0, np.cumsum(np.bincount(token, minlength=len(rarity))))
        length = (np.diff(starts) / mean_length)[self.document]
        self.weight = rarity[token] * often * (K1 + 1) / (often + K1 * (1 - B + B * length))

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """How well each document of the shard matches a document with these ids."""
        tokens = np.unique(ids)
        if len(tokens) > QUERY_TOKENS:
            tokens = tokens[np.argpartition(-self.rarity[tokens], QUERY_TOKENS)[:QUERY_TOKENS]]
        runs = [slice(a, b) for a, b in zip(self.first[tokens].tolist(), self.first[tokens + 1].tolist())]
        return np.bincount(np.concatenate([self.document[run] for run in runs]),
                           np.concatenate([self.weight[run] for run in runs]), self.documents)


class Packer:
    """Fills sequences of ``length`` tokens; a piece is (document, start, tokens, sequence, offset)."""

    def __init__(self, length: int):
        self.length, self.sequence, self.filled = length, 0, 0
        self.seed: np.ndarray | None = None

    def pack(self, ids: np.ndarray, starts: np.ndarray, index: Index) -> Iterator[tuple[int, int, int, int, int]]:
        """Pieces of all documents of a shard. The last sequence may stay open for the next shard."""
        unused = np.ones(index.documents, bool)
        scores = None if self.seed is None else index.scores(self.seed)
        for _ in range(index.documents):
            # Without a related document left, the next one in order follows.
            document = int(np.argmax(unused if scores is None else np.where(unused, scores, -1)))
            unused[document] = False
            own = ids[starts[document]:starts[document + 1]]
            start, opened = 0, False
            while start < len(own):
                opened |= not self.filled
                size = min(len(own) - start, self.length - self.filled)
                yield document, start, size, self.sequence, self.filled
                start, self.filled = start + size, self.filled + size
                if self.filled == self.length:
                    self.sequence, self.filled = self.sequence + 1, 0
            if opened:
                self.seed, scores = own.copy(), index.scores(own)


def split_at_powers(pieces: list[tuple], total: int) -> Iterator[tuple]:
    """The pieces of an unfinished sequence of ``total`` tokens, dealt to sequences whose lengths are powers of two."""
    left, number = total, 0
    room = 1 << left.bit_length() - 1
    size = room
    for *document, start, tokens, sequence, _ in pieces:
        while tokens:
            part = min(tokens, room)
            yield *document, start, part, sequence + number, size - room
            start, tokens, room, left = start + part, tokens - part, room - part, left - part
            if not room and left:
                number, size = number + 1, 1 << left.bit_length() - 1
                room = size


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 1024,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents, each followed by ``end_id``, cut into pieces that fill sequences of ``length`` tokens.

    Returns for each piece ``key``, ``start`` (tokens of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence. Every token is in one piece. The few tokens left at the end of a
    partition go to sequences whose lengths are powers of two, so none needs padding.

    A null or empty text is ``end_id`` alone. Repeated rows are packed as often as
    they occur. Other columns are not looked at.
    """
    size = max(vocabulary_size(tokenizer_file), end_id + 1)
    coded = staged(tokenized(docs, tokenizer_file, end_id, key, text), "packing-tokens")
    kind = coded.schema["key"].dataType.simpleString()
    documents, tokens = coded.agg(F.count("*"), F.sum("n_tokens")).first()
    counts = documents_per_token(coded, size)
    rarity = np.log1p((documents - counts + 0.5) / (counts + 0.5))
    mean_length = (tokens or 1) / (documents or 1)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, open_pieces = Packer(length), []
        first_sequence = TaskContext.get().partitionId() << 33

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            keys, totals, wholes, start, tokens, sequence, offset = zip(*pieces)
            data = [whole[a:a + n].astype("<u4").tobytes() for whole, a, n in zip(wholes, start, tokens)]
            return pa.record_batch({
                "key": pa.array(keys, batch.schema.field("key").type), "start": pa.array(start, pa.int64()),
                "length": pa.array(tokens, pa.int64()), "ids": pa.array(data, pa.binary()),
                "doc_tokens": pa.array(totals, pa.int64()),
                "sequence_id": pa.array([first_sequence + s for s in sequence], pa.int64()), "offset": pa.array(offset, pa.int64())})

        for batch in slices(batches, "ids", SHARD_BYTES):
            ids, starts = _all_ids(batch.column("ids"), id_type(size))
            keys, done = batch.column("key").to_pylist(), []
            for document, *place in packer.pack(ids, starts, Index(ids, starts, rarity, mean_length)):
                whole = ids[starts[document]:starts[document + 1]]
                open_pieces.append((keys[document], len(whole), whole, *place))
                if place[1] + place[3] == length:  # the sequence is full
                    done += open_pieces
                    open_pieces = []
                if len(done) > 2_000:
                    yield table(done)
                    done = []
            open_pieces = [(k, n, whole.copy(), *place) for k, n, whole, *place in open_pieces]
            if done:
                yield table(done)
        if open_pieces:
            yield table(list(split_at_powers(open_pieces, packer.filled)))

    return (coded.withColumn("row", F.monotonically_increasing_id())
            .repartitionByRange("order", "row").sortWithinPartitions("order", "row").select("key", "ids")
            .mapInArrow(fill, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("key", key))

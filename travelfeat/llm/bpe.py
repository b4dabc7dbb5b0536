"""Byte-level BPE through a sentencepiece model that is made from a list of ranks.

Nothing is trained. Each byte of a token is written as one visible character,
each token becomes a piece whose score is its negative rank, and the text is
left as it is. The merges that sentencepiece then makes, best score first,
are those of the ranks.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from travelfeat.llm.batches import slices
from travelfeat.llm.chunks import ChunkEncoder, binary_array

# How texts are split before any merge; part of the vocabulary's definition.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Bytes of words that a Python worker keeps between batches; it lives on after its task.
REMEMBERED = 50 << 20

# Bytes stand as the characters from U+4E00 on, which no rule of sentencepiece touches.
_FIRST = 0x4E00
_AS_CHARACTERS = {byte: chr(_FIRST + byte) for byte in range(256)}


def _characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_AS_CHARACTERS)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks + 1 (0 is the unknown piece)."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must be 0, 1, 2, ... without a gap")
    model = pb.ModelProto()
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(ranks) + 1
    model.trainer_spec.unk_id = 0
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=_characters(token), score=-rank, type=pb.ModelProto.SentencePiece.NORMAL)
    return model.SerializeToString()


class ByteBpe:
    """Encodes and decodes texts with a file of ranks."""

    def __init__(self, ranks_file: str):
        from sentencepiece import SentencePieceProcessor

        self.ranks = read_ranks(ranks_file)
        self.pieces = pa.array([token for token, _ in sorted(self.ranks.items(), key=lambda item: item[1])], pa.binary())
        self.processor = SentencePieceProcessor(model_proto=sentencepiece_model(self.ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.encoder = ChunkEncoder(self._encode_chunks, REMEMBERED)

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        words = [[word.encode() for word in self.split(chunk)] for chunk in chunks]
        new = list({word for group in words for word in group if word not in self.ranks})
        merged = dict(zip(new, self.processor.encode([_characters(w) for w in new], num_threads=1)))
        for group in words:
            ids: list[int] = []
            for word in group:
                rank = self.ranks.get(word)  # a word that is a token needs no merges
                ids += [i - 1 for i in merged[word]] if rank is None else [rank]
            yield np.array(ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's begin; none for a null."""
        return self.encoder.encode(texts)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The bytes that each stretch of ``ids`` stands for."""
        data = self.pieces.take(pa.array(ids))
        edges = np.frombuffer(data.buffers()[1], np.int32)[data.offset:data.offset + len(data) + 1]
        return binary_array(np.frombuffer(data.buffers()[2] or b"", np.uint8), edges[starts].astype(np.int64))


@functools.lru_cache(maxsize=1)
def worker_bpe(ranks_file: str) -> ByteBpe:
    """One encoder per Python worker, with the words it has seen."""
    return ByteBpe(ranks_file)


def encode_documents(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit), ``n_tokens`` and ``decoded`` (binary) to every row.

    A null or empty text has no ids. Columns of ``docs`` with one of these
    names are replaced; repeated rows stay.
    """
    added = {"ids": BinaryType(), "n_tokens": LongType(), "decoded": BinaryType()}
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    docs = docs.select(*kept)
    schema = StructType(docs.schema.fields + [StructField(name, kind) for name, kind in added.items()])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(ranks_file)
        for batch in slices(batches, text):
            ids, starts = bpe.encode(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, binary_array(ids, starts), pa.array(np.diff(starts), pa.int64()), bpe.decode(ids, starts)],
                names=schema.names)

    return docs.mapInArrow(encode, schema)

"""Token ids of whole documents in binary shards, with an index for keyed access.

A store is a folder with three parts:

* ``shards/``: raw little-endian ids, document after document in ascending key
  order, 16 bits an id where the vocabulary allows it, else 32;
* ``index/``: one file per bucket of keys. A minimal perfect hash maps a key to
  an entry with its fingerprint, shard, position and length, so a lookup takes
  constant time however many documents there are;
* ``keys``, ``continued``, ``manifest``: Parquet tables that list the keys and the shard and
  index files that belong to the store. Files left by a lost task are in
  neither and are never read.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travelfeat.llm.batches import slices
from travelfeat.llm.chunks import ChunkEncoder
from travelfeat.llm.perfect_hash import PerfectHash, from_bytes, to_bytes
from travelfeat.llm.storage import create, open_file

LINE_WORDS = 100
ORDERED_CHARACTERS = 64
_ENTRY = "copy int, shard int, file string, position long, n_tokens long"


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> ChunkEncoder:
    """Encoder for a byte-level BPE file of the ``tokenizers`` library; special tokens' names are ordinary text.

    One is kept per Python worker, with the words it has seen.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    encode = functools.partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    line_end = encode(["\n"])[0].ids
    plain = re.compile(r" ?\S+").fullmatch

    def encode_many(chunks: list[str]) -> Iterator[bytes]:
        # Words are encoded by the line: a line end between them is a token of its own and joins none.
        words = [chunk for chunk in chunks if plain(chunk)]
        lines = encode(["\n".join([*words[k:k + LINE_WORDS], ""]) for k in range(0, len(words), LINE_WORDS)])
        ids = np.array([i for line in lines for i in line.ids], "<u4")
        ends = np.flatnonzero(ids == line_end[0])
        data, starts = ids.tobytes(), np.append(0, ends + 1)
        known = dict(zip(words, (data[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist()))))
        others = [chunk for chunk in chunks if chunk not in known]
        known.update(zip(others, (np.array(e.ids, "<u4").tobytes() for e in encode(others))))
        return map(known.__getitem__, chunks)

    return ChunkEncoder(encode_many)


def vocabulary_size(tokenizer_file: str) -> int:
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file).get_vocab_size()


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                key: str = "doc_id", text: str = "text") -> None:
    """Tokenize ``text``, append ``end_id`` to each document and write a store at ``folder``.

    A null or empty text is the end id alone. Rows with equal keys are all
    kept, side by side in the order of their texts' first ``ORDERED_CHARACTERS``,
    and told apart by ``copy`` 0, 1, ...; a null key comes first. They may fill
    any number of shards. Other columns are not stored.
    """
    spark = docs.sparkSession
    wide = max(vocabulary_size(tokenizer_file), end_id + 1) > 1 << 16
    id_type = "<u4" if wide else "<u2"
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.substring(F.col(text), 1, ORDERED_CHARACTERS).alias("head"),
                       F.monotonically_increasing_id().alias("row"))
    key_type = rows.schema["key"].dataType.simpleString()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        shard, out, position, last, copy = TaskContext.get().partitionId(), None, 0, object(), 0
        name = f"shards/{shard:07d}-{uuid.uuid4().hex}.ids"
        try:
            for batch in slices(batches, "text"):
                out = out or create(f"{folder}/{name}")
                ids, starts = encoder.encode(batch.column("text"))
                out.write(np.insert(ids, starts[1:], end_id).astype(id_type).tobytes())
                sizes = np.diff(starts) + 1
                copies = []
                for this in batch.column("key").to_pylist():
                    copy = copy + 1 if this == last else 0
                    last = this
                    copies.append(copy)
                ends = position + np.cumsum(sizes)
                yield pa.record_batch({
                    "key": batch.column("key"), "copy": pa.array(copies, pa.int32()),
                    "shard": pa.array([shard] * len(sizes), pa.int32()), "file": [name] * len(sizes),
                    "position": pa.array(ends - sizes, pa.int64()), "n_tokens": pa.array(sizes, pa.int64())})
                position = int(ends[-1])
        finally:
            if out:
                out.close()

    (rows.repartitionByRange("key", "head", "row").sortWithinPartitions("key", "head", "row").select("key", "text")
     .mapInArrow(write_shard, f"key {key_type}, {_ENTRY}")
     .write.parquet(f"{folder}/keys"))
    stored = spark.read.parquet(f"{folder}/keys")
    shards = stored.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n_tokens"))
    (shards.withColumn("start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens"))
     .withColumn("id_bytes", F.lit(4 if wide else 2))
     .write.parquet(f"{folder}/manifest"))
    _earlier_copies(stored).write.parquet(f"{folder}/continued")
    entries = _entries(spark, folder)
    buckets = max(1, spark.read.parquet(f"{folder}/manifest").count())

    def write_index(group: pd.DataFrame) -> pd.DataFrame:
        bucket, hashes = int(group["bucket"].iloc[0]), _hash_rows(group)
        numbers = PerfectHash.build(hashes)
        order = np.argsort(numbers.find(hashes))
        name = f"index/{bucket:07d}-{uuid.uuid4().hex}.npz"
        with create(f"{folder}/{name}") as out:
            out.write(to_bytes(
                sizes=numbers.sizes, words=numbers.words,
                fingerprint=hashes[order, 1].astype(np.uint32),
                **{c: group[c].to_numpy()[order] for c in ("shard", "position", "n_tokens")}))
        return pd.DataFrame({"bucket": [bucket], "buckets": [buckets], "file": [name]})

    (_hashed(entries, buckets).select("bucket", "h1", "h2", "shard", "position", "n_tokens")
     .groupBy("bucket").applyInPandas(write_index, "bucket int, buckets int, file string")
     .write.parquet(f"{folder}/index_files"))


def _earlier_copies(stored: DataFrame) -> DataFrame:
    """For each shard that begins with the last key of the one before: the rows of that key in earlier shards.

    Only a shard's first key can have begun before it, so this has a row per shard at most.
    """
    first = stored.where("position = 0").select("key", "shard")
    keys = first.select(F.col("key").alias("first_key")).distinct()
    counts = (stored.join(keys, F.col("key").eqNullSafe(F.col("first_key")), "left_semi")
              .groupBy("key", "shard").agg(F.count("*").alias("rows")))
    before = F.sum("rows").over(Window.partitionBy("key").orderBy("shard")) - F.col("rows")
    return (counts.withColumn("earlier", before).where("earlier > 0")
            .select(F.col("shard").alias("later_shard"), F.col("key").alias("continued_key"), F.col("earlier").cast("int")))


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents, with copies numbered over all shards."""
    stored, continued = (spark.read.parquet(f"{folder}/{name}") for name in ("keys", "continued"))
    same = (F.col("shard") == F.col("later_shard")) & F.col("key").eqNullSafe(F.col("continued_key"))
    return (stored.join(continued, same, "left").withColumn("copy", F.col("copy") + F.coalesce("earlier", F.lit(0)))
            .select(*stored.columns))


def _hashed(keys: DataFrame, buckets: int) -> DataFrame:
    """Two hashes of (key, copy), and the index bucket that holds it."""
    named = F.coalesce(F.concat(F.lit("="), F.col("key").cast("string")), F.lit(""))
    return keys.withColumns({
        "h1": F.xxhash64(named, "copy"), "h2": F.xxhash64("copy", F.lit(1), named),
        "bucket": F.pmod(F.xxhash64(F.lit(2), named, "copy"), F.lit(buckets)).cast("int")})


def _hash_rows(group: pd.DataFrame) -> np.ndarray:
    return np.ascontiguousarray(group[["h1", "h2"]].to_numpy(np.int64)).view(np.uint64)


def look_up(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The stored ids of each row of ``keys`` (key, copy).

    Returns key, copy, start (ids of all documents before it), n_tokens, and
    ids as little-endian unsigned 32-bit integers. A key that is not in the
    store gives no row; a strange key passes a fingerprint once in 2**32.
    """
    files = spark.read.parquet(f"{folder}/index_files")
    first = files.select("buckets").first()
    buckets = first["buckets"] if first else 1  # as many as there are shards
    key_type = keys.schema["key"].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, index, numbers = None, {}, None
        for rows in batches:
            for file, group in rows.groupby("file", sort=False):
                if file != name:
                    with open_file(f"{folder}/{file}") as source:
                        name, index = file, from_bytes(source.read())
                    numbers = PerfectHash(index["sizes"], index["words"])
                hashes = _hash_rows(group)
                at = numbers.find(hashes)
                known = (at >= 0) & (index["fingerprint"][at] == hashes[:, 1].astype(np.uint32))
                at = at[known]
                yield group.loc[known, ["key", "copy"]].assign(
                    shard=index["shard"][at], position=index["position"][at], n_tokens=index["n_tokens"][at])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows, ids = batch.slice(part, 500), []
                for file, position, count, width in zip(*(
                        rows.column(c).to_pylist() for c in ("file", "position", "n_tokens", "id_bytes"))):
                    if file != name:
                        name, source = file, open_file(f"{folder}/{file}")
                    source.seek(position * width)
                    ids.append(np.frombuffer(source.read(count * width), f"<u{width}").astype("<u4").tobytes())
                yield pa.record_batch({**{c: rows.column(c) for c in ("key", "copy", "start", "n_tokens")},
                                       "ids": pa.array(ids, pa.binary())})

    found = (_hashed(keys.select("key", "copy"), buckets)
             .join(files.select("bucket", "file"), "bucket")
             .repartition(buckets, "bucket").sortWithinPartitions("file")
             .select("key", "copy", "h1", "h2", "file")
             .mapInPandas(find, f"key {key_type}, copy int, shard int, position long, n_tokens long"))
    shards = spark.read.parquet(f"{folder}/manifest").select(
        "shard", "file", "id_bytes", F.col("start").alias("shard_start"))
    return (found.join(shards, "shard")
            .withColumn("start", F.col("shard_start") + F.col("position"))
            .repartitionByRange(buckets, "start").sortWithinPartitions("start")
            .mapInArrow(read, f"key {key_type}, copy int, start long, n_tokens long, ids binary"))


def stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every (key, copy) of a store."""
    return _entries(spark, folder).select("key", "copy")

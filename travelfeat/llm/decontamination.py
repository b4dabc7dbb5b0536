"""Find passages of benchmark items in documents by a prefix-filtered set join.

An item is seen as windows of consecutive words, a window as a set of short
shingles. A document that contains a window contains all of its shingles, so
it is enough to join on one of them, the prefix: the window's rarest shingle
over all documents. The positions then say where the window must lie, and
the words there are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travelfeat.llm.batches import byte_table, hash_words, sequence_hash, slices, text_buffer
from travelfeat.llm.storage import staged

# Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
SHINGLE = 3
# Size of the bit map of wanted shingles that every task receives: 8 MB whatever the benchmark's size.
# A fuller map only lets more shingles through to the join, which then drops them.
MAP_BITS = 1 << 26
# Places of one output batch: a text that repeats a passage all along is never held with the words around each place.
PLACES = 10_000


def _words(column: pa.Array):
    buffer, offsets = text_buffer(column)
    return buffer, hash_words(buffer, offsets, byte_table(SEPARATORS))


def _spelt(buffer: np.ndarray, start: int, end: int) -> bytes:
    """The words between two byte positions, lower-cased and joined by one space."""
    return b" ".join(buffer[start:end].tobytes().translate(_PLAIN).split())


_PLAIN = bytes(32 if b in SEPARATORS else ord(chr(b).lower()) if b < 128 else b for b in range(256))


def _near(buffer: np.ndarray, words, first: int, last: int, at: int, size: int, window: int) -> tuple[int, bytes]:
    """The words that a window holding the shingle at word ``at`` can reach, and how many of them lie before it.
    ``first`` and ``last`` bound the text."""
    low, high = max(first, at + size - window), min(last, at + window)
    return at - low, _spelt(buffer, words.start[low], words.end[high - 1])


def item_shingles(items: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """The shingles of every item with words, each with the words around it.

    ``length`` is that of a window: ``window`` words, or the whole of a shorter
    item; ``size`` that of a shingle: ``SHINGLE`` words, or the whole of a
    shorter window. ``whole`` tells an item's texts apart.
    """
    kind = items.schema[item].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            buffer, words = _words(batch.column("text"))
            for i in range(batch.num_rows):
                first, last = words.first[i:i + 2].tolist()
                if first == last:
                    continue
                length = min(window, last - first)
                size = min(SHINGLE, length)
                hashes = sequence_hash(words.hashes[first:last], size).view(np.int64)
                n = len(hashes)
                before, near = zip(*(_near(buffer, words, first, last, first + k, size, window) for k in range(n)))
                yield pa.record_batch({
                    "item": pa.array(batch.column("item").slice(i, 1).to_pylist() * n, batch.column("item").type),
                    "whole": pa.array([int(np.bitwise_xor.reduce(hashes * np.arange(1, 2 * n, 2)))] * n, pa.int64()),
                    "length": pa.array([length] * n, pa.int32()), "size": pa.array([size] * n, pa.int32()),
                    "position": pa.array(np.arange(n, dtype=np.int32)), "shingle": pa.array(hashes),
                    "item_before": pa.array(before, pa.int32()), "item_near": pa.array(near, pa.binary())})

    return (items.select(F.col(f"`{item}`").alias("item"), F.col(f"`{text}`").alias("text"))
            .mapInArrow(cut, f"item {kind}, whole long, length int, size int, position int, shingle long, "
                             "item_before int, item_near binary"))


def _bit_map(shingles: DataFrame) -> np.ndarray:
    """A bit for each value of ``shingle``, by its remainder; at most MAP_BITS / 64 rows reach the driver."""
    bit = F.pmod("shingle", F.lit(MAP_BITS))
    rows = (shingles.select(F.floor(bit / 64).alias("word"), F.expr(f"1L << cast(pmod(shingle, {MAP_BITS}) % 64 as int)").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    words = np.zeros(MAP_BITS // 64, np.int64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return words


def _wanted(bit_map: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Positions of the shingles that the map may hold."""
    bit = (shingles.view(np.int64) % MAP_BITS)
    return np.flatnonzero((bit_map[bit >> 6] >> (bit & 63)) & 1)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, doc: str = "doc_id",
                  text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every document row with what it shares with benchmark items.

    Returns the document's key, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``item_ids`` (sorted as strings, of the items with
    an occurring window) and ``n_items``. Null and empty texts have no words.
    Repeated documents stay, each with its result; repeated items count once,
    and an item with a null id marks words but is not named. An item
    without a word occurs nowhere.
    """
    spark = docs.sparkSession
    shingles = staged(item_shingles(items, item, item_text, window), "item-shingles")
    sizes = sorted(r["size"] for r in shingles.select("size").distinct().collect())  # at most SHINGLE values
    rows = docs.select(F.col(f"`{doc}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    doc_type = rows.schema["doc"].dataType.simpleString()

    every = spark.sparkContext.broadcast(_bit_map(shingles))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, words = _words(batch.column("text"))
            found = []
            for size in sizes:
                runs = sequence_hash(words.hashes, size)
                at = _wanted(every.value, runs)
                owner = np.searchsorted(words.first, at, side="right")
                found.append(runs[at[at + size <= words.first[owner]]])
            values, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.record_batch({"shingle": pa.array(values.view(np.int64)), "times": pa.array(times)})

    frequency = (rows.select("text").mapInArrow(count, "shingle long, times long")
                 .groupBy("shingle").agg(F.sum("times").alias("times")))

    # A window whose rarest shingle occurs nowhere can't occur either.
    counted = shingles.distinct().join(frequency, "shingle", "left").fillna(0, ["times"])
    text_of = Window.partitionBy("item", "whole")
    span = text_of.orderBy("position").rowsBetween(0, window - SHINGLE)
    anchor = F.min(F.struct("times", "position", "shingle", "length", "item_before", "item_near")).over(span)
    prefixes = staged(
        counted.withColumn("anchor", anchor).withColumn("last", F.max("position").over(text_of))
        .where("position <= last + size - length and anchor.times > 0")
        .select("item", "anchor.*").distinct(), "prefixes")
    chosen = spark.sparkContext.broadcast(_bit_map(prefixes))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            buffer, words = _words(batch.column("text"))
            row, doc, none = batch.column("row"), batch.column("doc"), pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [row, doc, pa.array(words.counts, pa.int64()), none, none.cast(pa.int32()), none.cast(pa.int32()),
                 pa.nulls(batch.num_rows, pa.binary())], names=columns)
            for size in sizes:
                runs = sequence_hash(words.hashes, size)
                found = _wanted(chosen.value, runs)
                owner = np.searchsorted(words.first, found, side="right") - 1
                inside = found + size <= words.first[owner + 1]
                found, owner = found[inside], owner[inside]
                for k in range(0, len(found), PLACES):
                    at, text_no = found[k:k + PLACES], owner[k:k + PLACES]
                    first = words.first[text_no]
                    before, near = zip(*(_near(buffer, words, low, high, q, size, window) for low, high, q in
                                         zip(first.tolist(), words.first[text_no + 1].tolist(), at.tolist())))
                    yield pa.RecordBatch.from_arrays(
                        [row.take(pa.array(text_no)), pa.nulls(len(at), doc.type), pa.nulls(len(at), pa.int64()),
                         pa.array(runs[at].view(np.int64)), pa.array((at - first).astype(np.int32)),
                         pa.array(before, pa.int32()), pa.array(near, pa.binary())], names=columns)

    # One row for each document, with its key and n_words, and one for each place where a window may lie.
    columns = ["row", "doc", "n_words", "shingle", "place", "before", "near"]
    read = staged(rows.select(F.monotonically_increasing_id().alias("row"), "doc", "text").mapInArrow(
        candidates, f"row long, doc {doc_type}, n_words long, shingle long, place int, before int, near binary"), "candidates")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                near, words = row.near.split(), row.item_near.split()
                shift = row.item_before - row.before
                begin = None
                for k in range(len(near) + 1):
                    same = k < len(near) and 0 <= k + shift < len(words) and near[k] == words[k + shift]
                    if same and begin is None:
                        begin = k
                    elif not same and begin is not None:
                        if k - begin >= row.length:
                            out.append((row.row, row.item, row.place - row.before + begin, row.place - row.before + k))
                        begin = None
            yield pd.DataFrame(out, columns=["row", "item", "start", "stop"])

    item_type = shingles.schema["item"].dataType.simpleString()
    hits = staged(
        read.where("shingle is not null").select("row", "shingle", "place", "before", "near")
        .join(prefixes.drop("times", "position"), "shingle")
        .mapInPandas(verify, f"row long, item {item_type}, start long, stop long"), "passages")
    so_far = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = (hits.select("row", "start", "stop").distinct()
               .withColumn("done", F.coalesce(F.max("stop").over(so_far), F.lit(0)))
               .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("stop") - F.greatest("start", "done"))).alias("n_hit")))
    named = (hits.select("row", F.col("item").cast("string").alias("item")).distinct()
             .groupBy("row").agg(F.array_sort(F.collect_list("item")).alias("item_ids")))
    return (read.where("n_words is not null").select("row", F.col("doc").alias(doc), "n_words")
            .join(covered.join(named, "row"), "row", "left")
            .select(doc, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("n_items", F.size("item_ids").cast("long")))

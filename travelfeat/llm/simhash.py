"""Near-duplicate documents by the Hamming distance of SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelfeat.llm.batches import slices
from travelfeat.llm.links import connected_components
from travelfeat.llm.storage import staged

SEED = 42
# Fingerprints that are compared in one task at most; a larger block is cut into pairs of parts.
PART = 20_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's shingles: bit i is 1 if more than half of their XXH64 hashes have it.

    A-Z count as a-z; words are split at ASCII white space. A text of fewer
    words is one shingle; without a word the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a long) of every row."""
    key_type = docs.schema[key].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"key": batch.column("key"),
                                   "fingerprint": pa.array(np.array(values, np.uint64).view(np.int64))})

    return (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
            .mapInArrow(hashed, f"key {key_type}, fingerprint long")
            .withColumnRenamed("key", key))


def _blocks(max_distance: int, spare: int) -> list[int]:
    """Bit masks of which two fingerprints within ``max_distance`` share at least one.

    The 64 bits are cut into ``max_distance + spare`` parts. The differing bits
    touch at most ``max_distance`` of them, so some ``spare`` parts are equal.
    """
    edges = np.linspace(0, 64, max_distance + spare + 1).astype(int).tolist()
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, spare)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def spanning_links(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join distinct fingerprints as all pairs within ``max_distance`` would, one less than the
    size of each group. A value that has joined a group is not compared with that group again."""
    left, low, high = values, [], []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier[-1]) <= max_distance
            node, found = frontier.pop(), left[near]
            low.append(np.full(len(found), node))
            high.append(found)
            frontier.extend(found)
            left = left[~near]
    empty = np.zeros(0, values.dtype)
    return np.concatenate([empty, *low]), np.concatenate([empty, *high])


def near_fingerprints(values: DataFrame, max_distance: int, spare: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct values of column ``fingerprint`` as all pairs within
    ``max_distance`` bits would.

    Values are joined on shared blocks and compared inside a block. Of a
    block with many values only the links of a spanning tree are returned. A
    block of more than ``PART`` values is cut into parts by hash, and every
    pair of parts is a task of its own, so memory stays bounded and no pair
    is left out.
    """
    masks = _blocks(max_distance, spare)
    blocks = values.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks))).alias("mask", "block"))
    shared = (blocks.groupBy("mask", "block").count().where("count > 1")
              .withColumn("parts", F.ceil(F.col("count") / PART).cast("int")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (blocks.join(shared, ["mask", "block"]).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .groupBy("mask", "block", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
             .agg(F.collect_list("fingerprint").alias("members")).select("members"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [spanning_links(np.asarray(m, np.int64), max_distance) for m in batch["members"]]
            yield pd.DataFrame({side: np.concatenate([np.zeros(0, np.int64), *(p[k] for p in pairs)])
                                for k, side in enumerate("ab")})

    return cells.mapInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``key``, ``fingerprint`` (16 hex digits) and ``component_id``: the smallest key that it
    reaches over links between fingerprints within ``max_distance`` bits, its own included.

    Null and empty texts have fingerprint 0 and link like any other. Repeated
    rows stay and share a component. A null key is never the smallest unless
    a group has no other. Other columns are not looked at.
    """
    hashed = staged(fingerprints(docs, key, text, shingle_words), "fingerprints")
    distinct = staged(hashed.groupBy("fingerprint").agg(F.min(f"`{key}`").alias("smallest")), "fingerprints")
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), max_distance))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    component = named.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(component, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

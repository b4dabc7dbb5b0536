"""Near-duplicate embeddings by cosine, with binary codes that rule out almost all pairs."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelfeat.llm.links import connected_components
from travelfeat.llm.storage import staged

CELL = 256  # vectors that a cell holds on average
PART = 4_096  # vectors on either side of one comparison; larger cells are cut into parts
# Width of the confidence bound in standard errors of the estimate.
CONFIDENCE = 4.0


@functools.cache
def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Each vector scaled to length 1; None where it is null, empty, zero, or has a null or non-finite part."""
    out: list[np.ndarray | None] = []
    for value in column.to_pylist():
        vector = np.array(value or [], float)  # a null part becomes NaN
        top = np.abs(vector).max() if vector.size else 0.0
        if not np.isfinite(top) or top == 0:
            out.append(None)
        else:
            vector = vector / top
            out.append(vector / np.sqrt(vector @ vector))
    return out


@functools.cache
def likely_flips(bits: int, count: int) -> np.ndarray:
    """Rows of 0 and 1: up to ``count`` sets of coordinates, sorted by closeness to 0, whose signs are likeliest to differ in a near copy.

    The cost of a set is taken as the sum of its squared ranks; the set of none comes first.
    """
    sets, cost = np.zeros((1, bits), np.int64), np.zeros(1)
    for rank in range(bits):
        added = sets.copy()
        added[:, rank] = 1
        sets, cost = np.concatenate([sets, added]), np.concatenate([cost, cost + (rank + 1) ** 2])
        best = np.argsort(cost, kind="stable")[:count]
        sets, cost = sets[best], cost[best]
    return sets


def probe_cells(rotated: np.ndarray, bits: int, probes: int) -> np.ndarray:
    """The cells nearest to each vector, its own first: a cell is the signs of the first ``bits`` coordinates.

    Neighbouring cells differ where a coordinate is close to 0, so those are
    the likeliest to hold a near copy.
    """
    first = rotated[:, :bits]
    home = (first > 0) @ (1 << np.arange(bits, dtype=np.int64))
    loose = np.argsort(np.abs(first), axis=1)
    flips = likely_flips(bits, 4 * probes)
    cost = np.take_along_axis(first ** 2, loose, axis=1) @ flips.T
    best = np.argsort(cost, axis=1, kind="stable")[:, :probes]
    flipped = ((1 << loose.astype(np.int64))[:, None, :] * flips[best]).sum(axis=2)
    return home[:, None] ^ flipped


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of each row, and its correction factor: the inner product of the row and its code scaled to length 1."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])


def may_reach(own: np.ndarray, codes: np.ndarray, factors: np.ndarray, threshold: float, confidence: float) -> np.ndarray:
    """Which rotated vectors (rows) and codes (columns) may have a cosine of at least ``threshold``.

    The inner product of vector and code over the factor estimates the
    cosine without bias. Its error is the part of the code that lies off the
    coded vector: at most ``confidence`` standard errors, which fall with the
    root of the dimension, and for pairs at the threshold never more than
    the sine of their angle. With an infinite ``confidence`` no pair is lost.
    """
    d = own.shape[1]
    signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
    estimate = (own.astype(np.float32) @ signs.T) / (factors * math.sqrt(d)).astype(np.float32)
    off = np.sqrt(np.maximum(0, 1 - factors ** 2)) / factors
    error = off * min(confidence / math.sqrt(max(1, d - 1)), math.sqrt(max(0, 1 - threshold ** 2)))
    return estimate >= (threshold - error - 1e-5).astype(np.float32)


def visits(cells: np.ndarray, homes: np.ndarray) -> np.ndarray:
    """Whether each row of ``cells`` holds each of ``homes``."""
    known, at = np.unique(homes, return_inverse=True)
    place = np.minimum(np.searchsorted(known, cells), len(known) - 1)
    seen = np.zeros((len(cells), len(known)), bool)
    row, column = np.nonzero(known[place] == cells)
    seen[row, place[row, column]] = True
    return seen[:, at]


def spanning_pairs(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of links ``a[left]`` - ``b[right]``, enough to connect what all of them connect."""
    kept = []
    pairs = np.column_stack([a[left], b[right]])
    while len(pairs):
        # Keep each item's link to its smallest neighbour, then look at the links between the stars.
        nodes, at = np.unique(pairs, return_inverse=True)
        at = at.reshape(-1, 2)
        least = np.arange(len(nodes))
        np.minimum.at(least, at[:, 0], at[:, 1])
        np.minimum.at(least, at[:, 1], at[:, 0])
        moved = np.flatnonzero(least != np.arange(len(nodes)))
        kept.append(np.column_stack([nodes[moved], nodes[least[moved]]]))
        root = least
        while (root != root[root]).any():
            root = root[root]
        pairs = nodes[root][at]
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
    return np.concatenate([np.zeros((0, 2), np.int64), *kept])


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id",
                    vector: str = "embedding", exact: bool = False) -> DataFrame:
    """Every row's ``key``, ``n_links`` (other rows with a cosine of at least ``threshold``) and
    ``component_id`` (the smallest key reachable over links, its own included).

    Vectors that are null, empty, zero, or hold a null or non-finite part
    link with nothing, nor do vectors of different lengths. Equal vectors
    are compared once and counted as often as they occur.

    Each distinct vector is stored with its binary code and correction
    factor. Codes alone visit the cells where near copies are likeliest,
    about the root of the number of cells; full vectors follow only those
    codes that may reach the threshold there. A pair is missed if neither
    visits the other's own cell, some 5 in 100 at a cosine of 0.9 and fewer
    above. No link below the threshold is ever made. ``exact`` compares the
    codes of all vectors and misses no pair, in time that grows with the
    square of their number.
    """
    kind = vectors.schema[key].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                units = [None if u is None else u.tobytes() for u in unit_vectors(part.column("vector"))]
                digests = [None if u is None else xxhash.xxh3_128_digest(u) for u in units]
                yield pa.record_batch({"key": part.column("key"), "digest": pa.array(digests, pa.binary()),
                                       "unit": pa.array(units, pa.binary())})

    rows = staged(vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))
                  .mapInArrow(hashed, f"key {kind}, digest binary, unit binary"), "vectors")
    count = rows.agg(F.approx_count_distinct("digest")).first()[0]
    bits = 0 if exact else max(0, round(math.log2(max(1, count) / CELL)))
    probes = math.ceil(2 ** (bits / 2))
    confidence = math.inf if exact else CONFIDENCE

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                turned, cells, codes, factors = [], [], [], []
                for unit in part.column("unit").to_pylist():
                    u = np.frombuffer(unit)
                    row = (u @ rotation(len(u)))[None]
                    code, factor = encode(row)
                    turned.append(row.astype(np.float32).tobytes())
                    cells.append(probe_cells(row, min(bits, len(u)), probes)[0])
                    codes.append(code.tobytes())
                    factors.append(factor[0])
                yield pa.record_batch({
                    **{name: part.column(name) for name in ("id", "digest", "smallest", "copies", "unit")},
                    "turned": pa.array(turned, pa.binary()), "code": pa.array(codes, pa.binary()),
                    "factor": pa.array(factors, pa.float64()), "cells": pa.array(cells, pa.list_(pa.int64()))})

    distinct = staged(rows.where("digest is not null").groupBy("digest").agg(
        F.min("key").alias("smallest"), F.count("*").alias("copies"), F.min("unit").alias("unit"))
        .withColumn("id", F.monotonically_increasing_id())
        .mapInArrow(coded, f"id long, digest binary, smallest {kind}, copies long, unit binary, turned binary, code binary, "
                           "factor double, cells array<long>")
        .withColumn("size", F.octet_length("unit")), "vectors")

    # Cells with many vectors are cut into parts on either side, and every two parts are compared.
    block = ["size", "cell", "a", "b"]
    visiting = distinct.select("id", "size", "code", "factor", F.col("cells")[0].alias("home"), F.explode("cells").alias("cell"))
    parts = (visiting.groupBy("size", "cell").agg(
        F.ceil(F.count_if(F.col("cell") == F.col("home")) / PART).cast("int").alias("own_parts"),
        F.ceil(F.count("*") / PART).cast("int").alias("parts")).where("own_parts > 0"))
    share = F.xxhash64("id")
    residents = (distinct.select("id", "size", "turned", F.col("cells")[0].alias("cell")).join(parts, ["size", "cell"])
                 .withColumn("a", F.pmod(share, "own_parts").cast("int"))
                 .withColumn("b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    guests = (visiting.join(parts, ["size", "cell"])
              .withColumn("b", F.pmod(share, "parts").cast("int"))
              .withColumn("a", F.explode(F.sequence(F.lit(0), F.col("own_parts") - 1))))

    def likely(group: pd.DataFrame) -> pd.DataFrame:
        """Vectors of a block that may have a link in it."""
        here = group["code"].isna().to_numpy()
        a, b = group[here], group[~here]
        if a.empty or b.empty:
            return group.iloc[:0][[*block, "id"]].assign(resident=True)
        own = np.frombuffer(b"".join(a["turned"]), np.float32).reshape(len(a), -1)
        codes = np.frombuffer(b"".join(b["code"]), np.uint8).reshape(len(b), -1)
        near = may_reach(own, codes, b["factor"].to_numpy(), threshold, confidence)
        near &= a["id"].to_numpy()[:, None] != b["id"].to_numpy()
        return pd.concat([a[near.any(axis=1)].assign(resident=True),
                          b[near.any(axis=0)].assign(resident=False)])[[*block, "id", "resident"]]

    def link(group: pd.DataFrame) -> pd.DataFrame:
        """Links of a block: their number per vector, and pairs that connect what all of them connect."""
        here = group["resident"].to_numpy()
        a, b = group[here], group[~here]
        if a.empty or b.empty:
            return pd.DataFrame({"id": [], "near": [], "links": []})
        own, other = (np.frombuffer(b"".join(side["unit"])).reshape(len(side), -1) for side in (a, b))
        ids_a, ids_b = a["id"].to_numpy(), b["id"].to_numpy()
        copies_a, copies_b = a["copies"].to_numpy(float), b["copies"].to_numpy(float)
        visited, homes = np.stack(a["cells"]), np.stack(b["cells"])[:, 0]
        links_a, links_b, pairs = np.zeros(len(a)), np.zeros(len(b)), []
        for k in range(0, len(a), 512):
            rows = slice(k, k + 512)
            near = own[rows] @ other.T >= threshold
            # Two vectors that visit each other meet twice; that counts where the smaller id is at home.
            near &= (ids_a[rows, None] < ids_b) | ((ids_a[rows, None] != ids_b) & ~visits(visited[rows], homes))
            links_a[rows] = near @ copies_b
            links_b += copies_a[rows] @ near
            pairs.append(spanning_pairs(*np.nonzero(near), ids_a[rows], ids_b))
        pairs = np.concatenate(pairs)
        ids, links = np.concatenate([ids_a, ids_b]), np.concatenate([links_a, links_b])
        return pd.DataFrame({
            "id": np.concatenate([ids[links > 0], pairs[:, 0]]),
            "near": pd.array([None] * int((links > 0).sum()) + pairs[:, 1].tolist(), "Int64"),
            "links": np.concatenate([links[links > 0], np.zeros(len(pairs))]).astype(int)})

    chosen = staged(residents.select(*block, "id", "turned")
                    .unionByName(guests.select(*block, "id", "code", "factor"), allowMissingColumns=True)
                    .groupBy(*block).applyInPandas(likely, "size int, cell long, a int, b int, id long, resident boolean"),
                    "likely-vectors")
    found = staged(chosen.join(distinct.select("id", "copies", "unit", "cells"), "id")
                   .groupBy(*block).applyInPandas(link, "id long, near long, links long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("near is not null").select("id", "near"))
    named = (distinct.select("id", "digest", "smallest", "copies")
             .join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("digest", "smallest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return (rows.select("key", "digest").join(named.join(smallest, "component"), "digest", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id")))

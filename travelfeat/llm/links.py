"""Groups of linked items, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelfeat.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked item with the smallest item that it reaches: ``node``, ``component``.

    ``links`` has two columns of one type, either order, repeats allowed;
    links with a null are left out. Items without a link are not returned.

    Every round hangs an item's larger neighbours, then its smaller ones, on
    the smallest item next to it. The links shrink to stars within a number
    of rounds that grows with the logarithm of the longest chain. A round
    only groups and joins rows of two items, and is written to shared storage.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = staged(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        up = (both.where("near > node").join(least, "node")
              .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = (up.join(least, "high")
                .select(F.explode(F.array(F.struct("low", "least"), F.struct(F.col("high").alias("low"), "least"))))
                .select(F.col("col.low").alias("high"), F.col("col.least").alias("low"))
                .where("high <> low").distinct())
        edges = staged(down, "links")
        last, state = state, _state(edges)
        if state == last:
            break
    root = edges.select("low").distinct()
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(root.select("low", "low")))


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"),
                           F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())

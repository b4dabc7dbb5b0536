"""Stationary distribution of a weighted directed graph (PageRank with damping).

For the damped walk with uniform teleport and dangling mass spread uniformly,
the solution is proportional to z = sum_k (d * P^T)^k 1, where P is the
row-normalised edge matrix. z needs no global scalar per step, so each step
is one join and one aggregation; the vector is normalised once at the end.
Lineage is cut with ``checkpoint()`` every few steps, into the shared
checkpoint folder of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelfeat.session import ensure_checkpoint_dir


def stationary_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
                    max_iter: int = 400, checkpoint_every: int = 10,
                    node_name: str = "node", rank_name: str = "rank") -> DataFrame:
    """Rank of every node on an edge of ``edges(src, dst, w)``; ranks sum to 1.

    rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/W(u) + sum over dangling u of rank(u)/N)
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    weights = (edges.where(F.col("w") > 0).groupBy("src", "dst").agg(F.sum("w").alias("w")))
    out_w = weights.groupBy("src").agg(F.sum("w").alias("__W"))
    probs = (weights.join(out_w, "src")
             .select("src", "dst", (F.col("w") / F.col("__W")).alias("p"))
             .checkpoint())
    nodes = (weights.select(F.col("src").alias("node"))
             .union(weights.select(F.col("dst").alias("node"))).distinct().checkpoint())
    z = _series(probs, nodes, damping, tol, max_iter, checkpoint_every)
    total = z.agg(F.sum("z")).first()[0]
    return z.select(F.col("node").alias(node_name), (F.col("z") / F.lit(total)).alias(rank_name))


def _series(probs, nodes, damping, tol, max_iter, checkpoint_every) -> DataFrame:
    """z by iteration z <- 1 + A z, until its normalised shape stays the same over a block of steps."""
    z = nodes.select("node", F.lit(1.0).alias("z"))
    # z grows along the leading direction, but its normalised shape settles
    # at the rate of the damped second eigenvalue; stop once the normalised
    # vector moves by less than tol (relative) over a block of steps.
    previous, previous_total = z, None
    for step in range(1, max_iter + 1):
        pushed = (probs.join(z, probs["src"] == z["node"])
                  .groupBy("dst").agg(F.sum(F.col("z") * F.col("p")).alias("__in")))
        z = (nodes.join(pushed, nodes["node"] == pushed["dst"], "left")
             .select("node", (F.lit(1.0) + F.lit(damping) * F.coalesce("__in", F.lit(0.0))).alias("z")))
        if step % checkpoint_every == 0:
            z = z.checkpoint()
            total = z.agg(F.sum("z")).first()[0]
            if previous_total is not None:
                change = (z.join(previous.withColumnRenamed("z", "__z0"), "node")
                          .agg(F.max(F.abs(F.col("z") / F.lit(total) - F.col("__z0") / F.lit(previous_total))
                                     / (F.col("z") / F.lit(total)))).first()[0])
                if change is None or change < tol:
                    return z
            previous, previous_total = z, total
    raise RuntimeError(f"the rank has not converged after {max_iter} steps")

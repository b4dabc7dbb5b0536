"""Distribution statistics computed with two-level aggregation.

Entropy and mode are computed from value counts, never from collected lists:
the first ``groupBy`` collapses rows per (key, value) with map-side partial
aggregation, the second works on at most one row per distinct value. A key
holding a large share of the input therefore never becomes one large list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def entropy_from_counts(n: Column, sum_c_ln_c: Column, k: Column) -> Column:
    """Shannon entropy in nats from total count n, sum of c*ln(c) and distinct count k.

    H = ln(n) - sum(c ln c) / n. One distinct value gives exactly 0.0; the
    result is clamped to [0, ln k] against rounding noise.
    """
    raw = F.log(n) - sum_c_ln_c / n
    return (F.when(k.isNull() | (k == 0), F.lit(None).cast("double"))
            .when(k == 1, F.lit(0.0))
            .otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.log(k.cast("double")))))


def entropy_and_mode(df: DataFrame, keys: list[str], value: Column,
                     entropy_name: str, mode_name: str | None = None) -> DataFrame:
    """Per key: entropy (nats) of the non-null values and a most frequent value.

    Ties of the mode go to the smallest value, so reruns agree. Keys without
    a non-null value do not appear; callers left-join onto their key set.
    """
    counts = (df.select(*keys, value.alias("__v")).where(F.col("__v").isNotNull())
              .groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c")))
    aggs = [
        F.sum("__c").alias("__n"),
        F.sum(F.col("__c") * F.log(F.col("__c"))).alias("__s"),
        F.count(F.lit(1)).alias("__k"),
    ]
    if mode_name:
        aggs.append(F.min_by("__v", F.struct(-F.col("__c"), F.col("__v"))).alias(mode_name))
    out = counts.groupBy(*keys).agg(*aggs)
    out = out.withColumn(entropy_name, entropy_from_counts(F.col("__n"), F.col("__s"), F.col("__k")))
    cols = [*keys, entropy_name] + ([mode_name] if mode_name else [])
    return out.select(*cols)


def multi_entropy(df: DataFrame, keys: list[str], values: dict[str, Column],
                  modes: dict[str, Column] | None = None) -> DataFrame:
    """Entropy of several value columns (and modes of others) in one pass.

    The columns are stacked into (feature, value) rows so a single pair of
    aggregations serves all of them, instead of one shuffle per feature.
    Output: keys, one ``<name>`` entropy per entry of ``values``, one
    ``<name>`` mode per entry of ``modes``, and ``__n_<name>`` value counts.
    """
    modes = modes or {}
    items = [F.struct(F.lit(name).alias("f"), col.cast("string").alias("v"))
             for name, col in {**values, **modes}.items()]
    stacked = (df.select(*keys, F.explode(F.array(*items)).alias("__fv"))
               .select(*keys, F.col("__fv.f").alias("__f"), F.col("__fv.v").alias("__v"))
               .where(F.col("__v").isNotNull()))
    counts = stacked.groupBy(*keys, "__f", "__v").agg(F.count(F.lit(1)).alias("__c"))
    aggs = []
    for name in values:
        is_f = F.col("__f") == name
        aggs += [
            F.sum(F.when(is_f, F.col("__c"))).alias(f"__n_{name}"),
            F.sum(F.when(is_f, F.col("__c") * F.log(F.col("__c")))).alias(f"__s_{name}"),
            F.count(F.when(is_f, F.lit(1))).alias(f"__k_{name}"),
        ]
    for name in modes:
        is_f = F.col("__f") == name
        aggs.append(F.min_by(F.when(is_f, F.col("__v")),
                             F.when(is_f, F.struct(-F.col("__c"), F.col("__v")))).alias(name))
    out = counts.groupBy(*keys).agg(*aggs)
    exprs = {name: entropy_from_counts(F.col(f"__n_{name}"), F.col(f"__s_{name}"),
                                       F.col(f"__k_{name}")) for name in values}
    out = out.withColumns(exprs)
    return out.select(*keys, *values.keys(), *modes.keys(), *[f"__n_{n}" for n in values])


def nearest_rank_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per key: row count ``n_rows`` and, per quantile q, the value of rank q * n (rounded, at least 1).

    Rows are first counted per distinct value, so a large group is never
    sorted, only its distinct values are. Rows without a value are left out.
    """
    group = Window.partitionBy(*keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    ranked = counts.withColumns({"__upto": F.sum("__c").over(group.orderBy(value)), "n_rows": F.sum("__c").over(group)})
    at_rank = {name: F.col("__upto") >= F.greatest(F.lit(1), F.round(F.lit(q) * F.col("n_rows")))
               for name, q in quantiles.items()}
    return ranked.groupBy(*keys).agg(F.first("n_rows").alias("n_rows"), *[
        F.min(F.when(reached, F.col(value))).alias(name) for name, reached in at_rank.items()])

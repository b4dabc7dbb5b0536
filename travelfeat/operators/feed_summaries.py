"""Daily summaries of the search feed that can be merged, and shifts of a day against the week before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelfeat.functions.rows import distinct_rows
from travelfeat.sources.sinks import path_exists, read_partitions, write_partitions

USER_SKETCH_BITS = 14  # about 0.8 % error
HITS_SKETCH_SIZE = 2_000  # ranks are off by about 0.2 %
WEEK = 7


def daily_summaries(search: DataFrame) -> DataFrame:
    """Per day and lower-cased lob, over distinct rows: ``n_rows`` and mergeable sketches of users and page hits."""
    rows = distinct_rows(search)
    return (rows.groupBy("date_part", F.lower("lob_name").alias("lob"))
            .agg(F.count("*").alias("n_rows"), F.hll_sketch_agg("uuid", USER_SKETCH_BITS).alias("user_sketch"),
                 F.count("hit_counts").alias("n_hits"), F.kll_sketch_agg_bigint("hit_counts", HITS_SKETCH_SIZE).alias("hits_sketch")))


def update_summaries(spark: SparkSession, search: DataFrame, path: str) -> DataFrame:
    """Bring the summary table at ``path`` up to date with the feed, and return it.

    Days are told apart by their number of delivered rows, which needs one
    narrow column. Only new days and those whose number changed are read in
    full; a day that is no longer delivered becomes empty.
    """
    delivered = search.groupBy("date_part").agg(F.count("*").alias("delivered"))
    changed = delivered.withColumn("stored", F.lit(None).cast("long"))
    if path_exists(spark, f"{path}/columns"):
        stored = (read_partitions(spark, path, "date_part").groupBy("date_part").agg(F.max("delivered").alias("stored")))
        changed = delivered.join(stored, "date_part", "full")
    days = [row[0] for row in changed.where(~F.col("delivered").eqNullSafe(F.col("stored"))).select("date_part").collect()]
    if days:
        summaries = daily_summaries(search.where(F.col("date_part").isin(days))).join(delivered, "date_part")
        write_partitions(summaries, path, "date_part", days)
    return read_partitions(spark, path, "date_part")


def _figures(n_rows, users, n_hits, hits, suffix: str = "") -> list:
    def quantile(rank: float):
        return F.when(n_hits > 0, F.kll_sketch_get_quantile_bigint(hits, F.lit(rank)))

    return [F.coalesce(n_rows, F.lit(0)).cast("long").alias(f"n_rows{suffix}"),
            F.coalesce(F.hll_sketch_estimate(users), F.lit(0)).cast("long").alias(f"users{suffix}"),
            quantile(0.5).alias(f"p50_hits{suffix}"), quantile(0.9).alias(f"p90_hits{suffix}")]


def feed_shift(summaries: DataFrame) -> DataFrame:
    """Per day and lob: rows, users and median and 90th percentile of page hits, and the same over the seven days before.

    Weekly figures come from merged summaries, so a user who was active on
    several days counts once.
    """
    later = summaries.withColumn("day", F.explode(F.sequence(F.date_add("date_part", 1), F.date_add("date_part", WEEK))))
    week = later.groupBy("day", "lob").agg(
        F.sum("n_rows").alias("week_rows"), F.hll_union_agg("user_sketch").alias("week_users"),
        F.sum("n_hits").alias("week_n_hits"), F.kll_merge_agg_bigint("hits_sketch").alias("week_hits")
    ).withColumnRenamed("lob", "week_lob")
    joined = summaries.join(week, (F.col("date_part") == F.col("day")) & F.col("lob").eqNullSafe(F.col("week_lob")), "left")
    return joined.select(
        "date_part", "lob", *_figures(F.col("n_rows"), F.col("user_sketch"), F.col("n_hits"), F.col("hits_sketch")),
        *_figures(F.col("week_rows"), F.col("week_users"), F.col("week_n_hits"), F.col("week_hits"), "_week"))


def sudden_shifts(shift: DataFrame, factor: float = 2.0, least_rows: int = 100) -> DataFrame:
    """The rows of ``feed_shift`` on which rows or users differ from the week's daily mean by ``factor`` or more.

    Lobs with fewer than ``least_rows`` rows in the week are left out; a lob
    that wasn't seen in the week before has no mean to compare with.
    """
    def far(now: str, week: str):
        mean = F.col(week) / WEEK
        return (F.col(now) >= factor * mean) | (F.col(now) * factor <= mean)

    return shift.where((F.col("n_rows_week") >= least_rows) & far("n_rows", "n_rows_week"))

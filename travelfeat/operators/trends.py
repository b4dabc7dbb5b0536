"""Cross-lob movement: co-occurrence transitions, per-user cross-lob maps,
the location x lob x day trend table, its lob prior and its checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travelfeat.functions.dates import as_date, date_lit
from travelfeat.functions.rows import distinct_rows
from travelfeat.sources.sinks import current_partitions, read_partitions, write_partitions

USER = ["uuid", "profile_type"]
TREND_KEY = ["last_location", "lob", "date_part"]
# Days, the first included, in which a searcher's next lobs count.
TREND_DAYS = 7


def lob_transition(search: DataFrame) -> DataFrame:
    """P(user also searches b | user searches a) from per-user co-occurrence.

    Users are first reduced to their set of lobs; users are then counted per
    distinct lob set, and pairs are expanded per distinct set only. The pair
    expansion therefore grows with the number of distinct lob sets (bounded
    by the lob vocabulary), not with the number of users.
    """
    user_lobs = (search.select(*USER, F.lower("lob_name").alias("lob"))
                 .where(F.col("lob").isNotNull()).distinct())
    sets = user_lobs.groupBy(*USER).agg(F.array_sort(F.collect_set("lob")).alias("lobs"))
    set_counts = sets.groupBy("lobs").agg(F.count(F.lit(1)).alias("n_users"))
    pairs = (set_counts
             .select("lobs", "n_users", F.explode("lobs").alias("lob"))
             .select("lob", "n_users", F.explode("lobs").alias("next_lob"))
             .where(F.col("lob") != F.col("next_lob")))
    counts = pairs.groupBy("lob", "next_lob").agg(F.sum("n_users").alias("users"))
    # One row per lob pair: the per-lob total is a window over a frame
    # bounded by the lob vocabulary squared.
    total = F.sum("users").over(Window.partitionBy("lob"))
    return counts.select("lob", "next_lob", F.col("users").cast("bigint").alias("users"),
                         (F.col("users") / total).alias("prob"))


def cross_lob_probs(users: DataFrame, transition: DataFrame) -> DataFrame:
    """Per user row: mean of the transition rows of the other lobs the user searched lately.

    The map depends only on (lob, last_searched_lobs), so it is computed once
    per distinct combination and joined back. The transition table is derived
    data bounded by the lob vocabulary squared; adaptive execution broadcasts
    it at run time once its measured size is known to be small.
    """
    return users.join(cross_lob_maps(users, transition), ["lob", "last_searched_lobs"], "left")


def cross_lob_maps(users: DataFrame, transition: DataFrame) -> DataFrame:
    """The map of ``cross_lob_probs`` for each distinct (lob, last_searched_lobs) of ``users``."""
    combos = users.select("lob", "last_searched_lobs").where(
        F.col("last_searched_lobs").isNotNull()).distinct()
    searched = (combos.select("lob", "last_searched_lobs",
                              F.explode(F.array_distinct("last_searched_lobs")).alias("a"))
                .where(F.col("a").isNotNull() & (F.col("a") != F.col("lob"))))
    trans = transition.select(F.col("lob").alias("a"), "next_lob", "prob")
    matched = searched.join(trans, "a")
    k = matched.groupBy("lob", "last_searched_lobs").agg(F.count_distinct("a").alias("__k"))
    sums = matched.groupBy("lob", "last_searched_lobs", "next_lob").agg(F.sum("prob").alias("__p"))
    return (sums.join(k, ["lob", "last_searched_lobs"])
            .groupBy("lob", "last_searched_lobs")
            .agg(F.map_from_entries(F.collect_list(
                F.struct("next_lob", F.col("__p") / F.col("__k")))).alias("cross_lob_probs")))


def sector_trend_build(search: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Location x lob x day: share of the day's searchers moving to each lob within a week.

    For a user active at (location L, lob a, day d) the targets are the
    distinct lobs the user searched on days d .. d+days-1. Searches are first
    reduced to one row per user and day, so a window over a user has a row for
    each day at most. They are then gathered by location, lob and day, and
    counted there without being moved again.
    """
    base = search.select(
        *USER, "date_part", F.lower("lob_name").alias("lob"),
        F.split(F.col("minimal_sc"), "::").getItem(0).alias("last_location"))
    base = base.where(F.col("lob").isNotNull() & (F.col("lob") != "")
                      & F.col("last_location").isNotNull() & (F.col("last_location") != ""))
    base = base.where(" AND ".join(f"{c} IS NOT NULL" for c in [*USER, "date_part"]))
    user_days = base.groupBy(*USER, "date_part").agg(F.collect_set(F.struct("last_location", "lob")).alias("__active"))
    week = Window.partitionBy(*USER).orderBy(F.unix_date("date_part")).rangeBetween(0, days - 1)
    lobs = F.flatten(F.collect_list(F.array_distinct("__active.lob")).over(week))
    active = (user_days.withColumn("__targets", F.array_distinct(lobs))
              .select("date_part", "__targets", F.explode("__active").alias("__a"))
              .select("__a.last_location", "__a.lob", "date_part", "__targets"))
    counts = (active.repartition(*TREND_KEY).select(*TREND_KEY, F.explode("__targets").alias("target"))
              .groupBy(*TREND_KEY, "target").agg(F.count(F.lit(1)).alias("__n")))
    return (counts.groupBy(*TREND_KEY)
            .agg(F.collect_list(F.struct("target", "__n")).alias("__t"), F.sum("__n").alias("__tot"))
            .select(*TREND_KEY, F.map_from_entries(F.transform(
                "__t", lambda e: F.struct(e.getField("target"),
                                          e.getField("__n") / F.col("__tot")))).alias("sector_to_lob_probs")))


def extend_trends(spark: SparkSession, search: DataFrame, day, path: str, days: int = TREND_DAYS) -> DataFrame:
    """Bring the trend table at ``path`` up to date with the searches of a new day.

    The day is a target of the ``days`` days up to itself, so these are
    rebuilt, from their own searches and those of later days if the new one
    came late. Older days are neither read nor written.
    """
    last = as_date(day)
    first = last - timedelta(days=days - 1)
    rows = search.where(F.col("date_part").between(date_lit(first), date_lit(last + timedelta(days=days - 1))))
    rebuilt = sector_trend_build(rows, days).where(F.col("date_part") <= date_lit(last))
    write_partitions(rebuilt, path, "date_part", [first + timedelta(days=k) for k in range(days)])
    return read_partitions(spark, path, "date_part").select(*TREND_KEY, "sector_to_lob_probs")


def lob_prior(trends: DataFrame) -> DataFrame:
    """Per (lob, day): mean over the non-null maps of each target's probability."""
    maps = distinct_rows(trends).where(F.col("sector_to_lob_probs").isNotNull())
    n_maps = maps.groupBy("lob", "date_part").agg(F.count(F.lit(1)).alias("__m"))
    sums = (maps.select("lob", "date_part", F.explode("sector_to_lob_probs").alias("target", "p"))
            .groupBy("lob", "date_part", "target").agg(F.sum("p").alias("__s")))
    entries = n_maps.join(sums, ["lob", "date_part"], "left")
    entry = F.when(F.col("target").isNotNull(),
                   F.struct("target", F.coalesce(F.col("__s"), F.lit(0.0)) / F.col("__m")))
    return (entries.groupBy("lob", "date_part")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("prior"))
            .select("lob", "date_part", F.col("prior").cast("map<string,double>").alias("prior")))


def trend_map_check(trends: DataFrame) -> DataFrame:
    """Distinct trend rows whose map is null, holds a bad value, or does not sum to 1."""
    m = F.col("sector_to_lob_probs")
    values = F.map_values(m)
    bad_value = F.exists(values, lambda v: v.isNull() | (v < 0) | (v > 1))
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
    issue = (F.when(m.isNull(), F.lit("null_map"))
             .when(bad_value, F.lit("bad_value"))
             .when((total > 1.001) | (total < 0.999), F.lit("bad_sum")))
    rows = distinct_rows(trends)
    return (rows.select(*TREND_KEY, issue.alias("issue"),
                        F.when(m.isNotNull(), total).alias("prob_sum"))
            .where(F.col("issue").isNotNull()))


def upsert_trend_day(spark, stored_trends: DataFrame, search: DataFrame, day, path: str) -> DataFrame:
    """Replace day ``day`` of the trend table at ``path`` with a rebuild from ``search``.

    The table is seeded from ``stored_trends`` (distinct rows, by date_part)
    on first use; afterwards only ``day`` is replaced, also by a rebuild
    without rows. A stop leaves either the old or the new day.
    """
    if not current_partitions(spark, path):
        write_partitions(distinct_rows(stored_trends), path, "date_part")
    first = as_date(day)
    week = search.where(F.col("date_part").between(date_lit(first), date_lit(first + timedelta(days=TREND_DAYS - 1))))
    rebuilt = sector_trend_build(week).where(F.col("date_part") == date_lit(first))
    write_partitions(rebuilt, path, "date_part", [first])
    return read_partitions(spark, path, "date_part").select(*TREND_KEY, "sector_to_lob_probs")

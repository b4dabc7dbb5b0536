"""Gap-based sessions of a user's visits, computed without sorting a whole
user in one task.

A visit at time t starts a session when the same user has no visit in
[t - gap, t). That test only looks back one gap, so it runs per (user,
gap-sized time bucket) plus the previous bucket's last time. The session of
each visit is then the latest start at or before it: a running max inside
(user, day) plus a carry-in from earlier days, computed over one row per
user-day. The largest sorted unit is one user-day, not one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30


def session_starts(times: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """(uuid, t) distinct visit times -> (uuid, t, session_start)."""
    gap = gap_minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col("t"))
    visits = times.select("uuid", "t").distinct().withColumn("__b", F.expr(f"unix_micros(t) div {gap}"))
    in_bucket = Window.partitionBy("uuid", "__b").orderBy("t")
    visits = visits.withColumn("__prev", F.lag("t").over(in_bucket))
    last_of_bucket = (visits.groupBy("uuid", "__b").agg(F.max("t").alias("__prev_bucket_max"))
                      .withColumn("__b", F.col("__b") + 1))
    visits = visits.join(last_of_bucket, ["uuid", "__b"], "left")
    prev = F.coalesce("__prev", "__prev_bucket_max")
    is_start = prev.isNull() | ((micros - F.unix_micros(prev)) >= gap)
    visits = visits.select("uuid", "t", F.to_date("t").alias("__day"),
                           F.when(is_start, F.col("t")).alias("__start"))
    running = (Window.partitionBy("uuid", "__day").orderBy("t")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    visits = visits.withColumn("__day_start", F.max("__start").over(running))
    per_day = visits.groupBy("uuid", "__day").agg(F.max("__start").alias("__last_start"))
    earlier = (Window.partitionBy("uuid").orderBy("__day")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_day.select("uuid", "__day", F.max("__last_start").over(earlier).alias("__carry"))
    out = visits.join(carry, ["uuid", "__day"], "left")
    return out.select("uuid", "t", F.coalesce("__day_start", "__carry").alias("session_start"))


def search_sessions(search: DataFrame, gap_minutes: int = GAP_MINUTES,
                    distinct_input: bool = False) -> DataFrame:
    """Sessions per uuid over distinct search rows with a visit time.

    Output: uuid, session_start, last_visit, n_rows, n_contexts (distinct
    minimal_sc, nulls ignored), hits (null when all null).
    """
    from travelfeat.functions.rows import distinct_rows
    rows = search if distinct_input else distinct_rows(search)
    rows = (rows.where(F.col("min_visit_start_time").isNotNull())
            .select("uuid", F.col("min_visit_start_time").alias("t"), "minimal_sc", "hit_counts"))
    starts = session_starts(rows.select("uuid", "t"), gap_minutes)
    tagged = rows.join(starts, ["uuid", "t"])
    per_ctx = tagged.groupBy("uuid", "session_start", "minimal_sc").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("hit_counts").alias("__h"), F.max("t").alias("__t"))
    out = per_ctx.groupBy("uuid", "session_start").agg(
        F.max("__t").alias("last_visit"), F.sum("__n").cast("bigint").alias("n_rows"),
        F.count("minimal_sc").alias("n_contexts"), F.sum("__h").cast("bigint").alias("hits"))
    return out.select("uuid", "session_start", "last_visit", "n_rows", "n_contexts", "hits")

"""Cohorts by booking history and search intent, and profile fields rebuilt
from the search feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelfeat.functions.dates import as_date, date_lit
from travelfeat.functions.text import status_norm
from travelfeat.operators.search import INTENT_DAYS, RUN_DATE


def cohort_assignment(search: DataFrame, bookings: DataFrame, profiles: DataFrame,
                      run_date=RUN_DATE, intent_days: int = INTENT_DAYS,
                      search_months: int = 6) -> DataFrame:
    """Cohort '<b>_<s>' per uuid seen in any of the three tables.

    b = 1 with a confirmed booking before the run date; s = 1 with a search in
    the intent window, 2 with one only in the older search window, else 0.
    Each table contributes flag columns; one ``groupBy(uuid)`` over their union
    combines them with partial aggregation.
    """
    run = as_date(run_date)
    run_c = date_lit(run)
    intent_start = date_lit(run - _dt.timedelta(days=intent_days))
    search_start = F.add_months(run_c, -search_months)
    day = F.col("date_part")
    null_int = F.lit(None).cast("int")
    s = search.select(
        "uuid", null_int.alias("b"),
        F.when((day >= intent_start) & (day < run_c), F.lit(1)).alias("s1"),
        F.when((day >= search_start) & (day < intent_start), F.lit(1)).alias("s2"))
    run_ts = F.to_timestamp(run_c)
    b = bookings.select(
        "uuid",
        F.when((status_norm(F.col("status")) == "CONFIRMED") & (F.col("booked_at") < run_ts),
               F.lit(1)).alias("b"),
        null_int.alias("s1"), null_int.alias("s2"))
    p = profiles.select("uuid", null_int.alias("b"), null_int.alias("s1"), null_int.alias("s2"))
    flags = (s.unionByName(b).unionByName(p).where(F.col("uuid").isNotNull())
             .groupBy("uuid").agg(F.max("b").alias("b"), F.max("s1").alias("s1"), F.max("s2").alias("s2")))
    has_booking = F.coalesce("b", F.lit(0))
    state = F.when(F.col("s1") == 1, F.lit(1)).when(F.col("s2") == 1, F.lit(2)).otherwise(F.lit(0))
    return flags.select("uuid", has_booking.alias("has_booking"), state.alias("search_state"),
                        F.concat_ws("_", has_booking.cast("string"), state.cast("string")).alias("cohort"))


def cohort_sizes(assignment: DataFrame) -> DataFrame:
    return assignment.groupBy("cohort").agg(F.count_distinct("uuid").alias("users"))


def profile_from_searches(search: DataFrame, run_date=RUN_DATE, months: int = 6) -> DataFrame:
    """Searched lobs (sorted, distinct, lower-cased) and days since the last search day."""
    run = date_lit(as_date(run_date))
    rows = search.where((F.col("date_part") >= F.add_months(run, -months)) & (F.col("date_part") < run))
    per_lob = rows.groupBy("uuid", "profile_type", F.lower("lob_name").alias("lob")).agg(
        F.max("date_part").alias("__last"))
    return per_lob.groupBy("uuid", "profile_type").agg(
        F.array_sort(F.collect_list("lob")).alias("last_searched_lobs"),
        F.datediff(run, F.max("__last")).alias("last_searched_recency"))


def cohort_moves_weekly(search: DataFrame, bookings: DataFrame, profiles: DataFrame, last_date=RUN_DATE,
                        intent_days: int = INTENT_DAYS, search_months: int = 6) -> DataFrame:
    """Per run date, one a week up to ``last_date``: users by their cohort a week before and now.

    The run dates go back to where the week before still lies after the first
    search day. A user who isn't known yet is in cohort 0_0. The tables are read
    once for all weeks: a user's cohort follows from the first confirmed
    booking and the last search day before each date.
    """
    last, first = as_date(last_date), search.agg(F.min("date_part")).first()[0]
    weeks = 0 if first is None else max(0, ((last - first).days - 1) // 7)
    dates = [last - _dt.timedelta(days=7 * k) for k in range(weeks, -1, -1)]
    booked = F.when(status_norm(F.col("status")) == "CONFIRMED", F.col("booked_at"))
    nothing = F.lit(None)
    seen = (search.select("uuid", F.col("date_part").alias("day"), nothing.cast("timestamp").alias("booked"))
            .union(bookings.select("uuid", nothing.cast("date"), booked))
            .union(profiles.select("uuid", nothing.cast("date"), nothing.cast("timestamp"))))
    users = seen.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(
        F.min("booked").alias("booked"),
        *[F.max(F.when(F.col("day") < F.lit(date), F.col("day"))).alias(f"searched_{k}") for k, date in enumerate(dates)])

    def cohort(k: int, date: _dt.date):
        run, searched = F.lit(date), F.col(f"searched_{k}")
        state = (F.when(searched >= F.lit(date - _dt.timedelta(days=intent_days)), "1")
                 .when(searched >= F.add_months(run, -search_months), "2").otherwise("0"))
        return F.concat(F.when(F.col("booked") < F.to_timestamp(run), "1_").otherwise("0_"), state)

    cohorts = [cohort(k, date) for k, date in enumerate(dates)]
    moves = [F.struct(F.lit(date).alias("run_date"), before.alias("cohort_before"), now.alias("cohort"))
             for date, before, now in zip(dates[1:], cohorts, cohorts[1:])]
    if not moves:
        return search.sparkSession.createDataFrame([], "run_date date, cohort_before string, cohort string, users bigint")
    return (users.select(F.explode(F.array(*moves)).alias("move")).groupBy("move.run_date", "move.cohort_before", "move.cohort")
            .agg(F.count("*").alias("users")))

"""Booking-side operators: de-duplicated bookings, revenue, cancellations,
lead times, booking history, point-in-time last booking and the state rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travelfeat.functions.dates import as_date, date_lit, month_start, utc_date
from travelfeat.functions.lob import lob_pass1
from travelfeat.functions.stats import nearest_rank_quantiles
from travelfeat.functions.text import status_norm
from travelfeat.operators.search import RUN_DATE

USER = ["uuid", "profile_type"]


def unique_bookings(bookings: DataFrame) -> DataFrame:
    """One row per booking_id; redelivered copies are identical, so any copy serves."""
    return bookings.dropDuplicates(["booking_id"])


def confirmed_bookings(bookings: DataFrame) -> DataFrame:
    return unique_bookings(bookings).where(status_norm(F.col("status")) == "CONFIRMED")


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """Unique bookings with normalised status and the UTC booking day."""
    return unique_bookings(bookings).select(
        "booking_id", "uuid", "profile_type", "lob_name", "booked_at",
        utc_date(F.col("booked_at")).alias("booking_day"), "travel_date", "source_city",
        "destination_city", "amount", "currency", status_norm(F.col("status")).alias("status"),
        "pax_count")


def booking_revenue_by_lob_day(bookings: DataFrame) -> DataFrame:
    """Per day, pass-1 lob and currency: confirmed count and gross, cancelled count and refunds."""
    b = unique_bookings(bookings)
    status = status_norm(F.col("status"))
    conf = status == "CONFIRMED"
    canc = status == "CANCELLED"
    return (b.groupBy(utc_date(F.col("booked_at")).alias("day"),
                      lob_pass1(F.col("lob_name")).alias("lob"), "currency")
            .agg(F.count(F.when(conf, F.lit(1))).alias("confirmed"),
                 F.coalesce(F.sum(F.when(conf, F.col("amount"))), F.lit(0.0)).alias("gross"),
                 F.count(F.when(canc, F.lit(1))).alias("cancelled"),
                 F.coalesce(F.sum(F.when(canc & (F.col("amount") < 0), F.col("amount"))),
                            F.lit(0.0)).alias("refunds")))


def booking_cancellation_rates(bookings: DataFrame) -> DataFrame:
    """Per month and pass-1 lob: bookings, cancellations, their share and refunded value."""
    b = unique_bookings(bookings)
    canc = status_norm(F.col("status")) == "CANCELLED"
    out = (b.groupBy(month_start(F.col("booked_at")).alias("month"),
                     lob_pass1(F.col("lob_name")).alias("lob"))
           .agg(F.count(F.lit(1)).alias("n_bookings"),
                F.count(F.when(canc, F.lit(1))).alias("n_cancelled"),
                F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), F.lit(0.0))
                .alias("refunds")))
    return out.select("month", "lob", "n_bookings", "n_cancelled",
                      (F.col("n_cancelled") / F.col("n_bookings")).alias("cancel_rate"), "refunds")


def booking_lead_quantiles(bookings: DataFrame) -> DataFrame:
    """Per month and pass-1 lob: exact count and p50 / p90 of days booked ahead.

    Values are exact nearest ranks, taken from counts per distinct lead time.
    """
    b = confirmed_bookings(bookings).where(F.col("travel_date").isNotNull())
    rows = b.select(month_start(F.col("booked_at")).alias("month"),
                    lob_pass1(F.col("lob_name")).alias("lob"),
                    F.datediff(F.col("travel_date"), utc_date(F.col("booked_at"))).alias("lead"))
    out = nearest_rank_quantiles(rows, ["month", "lob"], "lead", {"p50": 0.5, "p90": 0.9})
    return out.select("month", "lob", "n_rows", F.col("p50").cast("int"), F.col("p90").cast("int"))


def booking_history_features(bookings: DataFrame, run_date=RUN_DATE, months: int = 6) -> DataFrame:
    """Per uuid over the months before the run date: bookings per lob, total,
    days since the last one and the summed amount."""
    run = date_lit(as_date(run_date))
    day = utc_date(F.col("booked_at"))
    b = (confirmed_bookings(bookings)
         .where((day >= F.add_months(run, -months)) & (day < run))
         .select("uuid", lob_pass1(F.col("lob_name")).alias("lob"), day.alias("day"), "amount"))
    per_lob = b.groupBy("uuid", "lob").agg(
        F.count(F.lit(1)).alias("n"), F.max("day").alias("last_day"), F.sum("amount").alias("amt"))
    return per_lob.groupBy("uuid").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("lob").isNotNull(),
                                                 F.struct("lob", "n")))).alias("lob_counts"),
        F.sum("n").cast("bigint").alias("n_bookings"),
        F.datediff(run, F.max("last_day")).alias("days_since_last"),
        F.sum("amt").alias("total_amount"))


def confirmed_by_day(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings per uuid, UTC day and pass-1 lob: ``n``, and the number and sum of their INR amounts.

    Booking features of any run date follow from these rows, so a range of
    days needs the bookings themselves only once.
    """
    inr = F.when(F.col("currency") == "INR", F.col("amount"))
    return (confirmed_bookings(bookings)
            .groupBy("uuid", utc_date(F.col("booked_at")).alias("day"), lob_pass1(F.col("lob_name")).alias("lob"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(inr).alias("inr_n"), F.sum(inr).alias("inr_amount")))


def booking_value_3m(cohort_users: DataFrame, booked_days: DataFrame, run_date=RUN_DATE,
                     months: int = 3) -> DataFrame:
    """Per cohort user: recent confirmed bookings, mean INR ticket value, recently
    booked lobs and days since the last booking before the run date.

    ``booked_days`` comes from ``confirmed_by_day``.
    """
    run = date_lit(as_date(run_date))
    recent = (F.col("day") >= F.add_months(run, -months)) & (F.col("day") < run)

    def total(column: str):
        return F.sum(F.when(recent, F.col(column)))

    per_user = booked_days.where(F.col("day") < run).groupBy("uuid").agg(
        total("n").alias("count_bookings_last_3_months"),
        (total("inr_amount") / F.nullif(total("inr_n"), F.lit(0))).alias("avg_atv_last_3_months"),
        F.array_sort(F.collect_set(F.when(recent, F.col("lob")))).alias("last_booked_lobs"),
        F.max("day").alias("__last"))
    users = cohort_users.select(*USER).distinct()
    joined = users.join(per_user, "uuid", "left")
    return joined.select(
        *USER,
        F.coalesce("count_bookings_last_3_months", F.lit(0)).cast("bigint")
        .alias("count_bookings_last_3_months"),
        "avg_atv_last_3_months",
        F.coalesce("last_booked_lobs", F.array().cast("array<string>")).alias("last_booked_lobs"),
        F.datediff(run, F.col("__last")).alias("user_last_booked_recency"))


def days_since_booking_of_lob(booked_days: DataFrame, lob: str, run_date=RUN_DATE) -> DataFrame:
    """Per uuid: days from the latest confirmed booking of ``lob`` before the run date to that date."""
    run = date_lit(as_date(run_date))
    return (booked_days.where((F.col("lob") == lob) & (F.col("day") < run))
            .groupBy("uuid").agg(F.datediff(run, F.max("day")).alias("user_last_lob_booked_recency")))


def last_booking_as_of(profiles: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per profile key and snapshot day: the user's latest confirmed booking strictly
    before that day, days since it and the number of earlier bookings.

    Point-in-time join without pairing every snapshot with every booking:
    bookings are pre-aggregated per (uuid, day), snapshot keys and booking
    days are put in one frame per uuid, and running aggregates over day order
    carry the state forward. A snapshot sorts before bookings of its own day,
    so same-day bookings never leak in. Each uuid partition holds one row per
    booking day and snapshot key, not one per booking.
    """
    keys = profiles.select("uuid", "profile_type", "lob", "date_part").distinct()
    daily = (confirmed_bookings(bookings)
             .groupBy("uuid", utc_date(F.col("booked_at")).alias("day"))
             .agg(F.count(F.lit(1)).alias("__n"),
                  F.max(F.struct("booked_at", "booking_id")).alias("__last")))
    events = (keys.select("uuid", "profile_type", "lob", F.col("date_part").alias("day"),
                          F.lit(0).alias("__kind"), F.lit(None).cast("bigint").alias("__n"),
                          F.lit(None).cast(daily.schema["__last"].dataType).alias("__last"))
              .unionByName(daily.select("uuid", F.lit(None).cast("string").alias("profile_type"),
                                        F.lit(None).cast("string").alias("lob"), "day",
                                        F.lit(1).alias("__kind"), "__n", "__last")))
    running = (Window.partitionBy("uuid").orderBy("day", "__kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    acc = events.select("*", F.sum("__n").over(running).alias("__cnt"),
                        F.max("__last").over(running).alias("__best"))
    snaps = acc.where(F.col("__kind") == 0)
    return snaps.select(
        "uuid", "profile_type", "lob", F.col("day").alias("date_part"),
        F.col("__best.booking_id").alias("last_booking_id"),
        F.col("__best.booked_at").alias("last_booked_at"),
        F.datediff(F.col("day"), utc_date(F.col("__best.booked_at"))).alias("days_since"),
        F.coalesce("__cnt", F.lit(0)).cast("bigint").alias("n_before"))


STATE_COLUMNS = ["uuid", "n_confirmed", "n_cancelled", "last_booked_at", "last_booking_id", "last_lob"]


def booking_state_parts(unique: DataFrame) -> DataFrame:
    """Booking state per uuid: confirmed and cancelled counts and the latest
    confirmed booking (ties to the larger id) with its pass-1 lob.

    All parts are sums or maxima, so states of disjoint booking sets merge by
    ``merge_booking_states`` in any order.
    """
    status = status_norm(F.col("status"))
    conf = status == "CONFIRMED"
    latest = F.when(conf, F.struct("booked_at", "booking_id", lob_pass1(F.col("lob_name")).alias("lob")))
    out = unique.groupBy("uuid").agg(
        F.count(F.when(conf, F.lit(1))).alias("n_confirmed"),
        F.count(F.when(status == "CANCELLED", F.lit(1))).alias("n_cancelled"),
        F.max(latest).alias("__latest"))
    return out.select("uuid", "n_confirmed", "n_cancelled",
                      F.col("__latest.booked_at").alias("last_booked_at"),
                      F.col("__latest.booking_id").alias("last_booking_id"),
                      F.col("__latest.lob").alias("last_lob"))


def merge_booking_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two states built from disjoint booking sets."""
    o = old.select("uuid", *[F.col(c).alias(f"o_{c}") for c in STATE_COLUMNS[1:]])
    n = new.select("uuid", *[F.col(c).alias(f"n_{c}") for c in STATE_COLUMNS[1:]])
    both = o.join(n, "uuid", "full")

    def latest(prefix):
        return F.when(F.col(f"{prefix}_last_booking_id").isNotNull(), F.struct(
            F.col(f"{prefix}_last_booked_at").alias("t"), F.col(f"{prefix}_last_booking_id").alias("id"),
            F.col(f"{prefix}_last_lob").alias("lob")))
    best = F.greatest(latest("o"), latest("n"))
    return both.select(
        "uuid",
        (F.coalesce("o_n_confirmed", F.lit(0)) + F.coalesce("n_n_confirmed", F.lit(0)))
        .cast("bigint").alias("n_confirmed"),
        (F.coalesce("o_n_cancelled", F.lit(0)) + F.coalesce("n_n_cancelled", F.lit(0)))
        .cast("bigint").alias("n_cancelled"),
        best.getField("t").alias("last_booked_at"),
        best.getField("id").alias("last_booking_id"),
        best.getField("lob").alias("last_lob"))

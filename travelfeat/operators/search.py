"""Search-funnel operators: scoping, funnel counts, sectors, booked flags,
context roll-up, open trips and the per-user trip features.

All steps are plain DataFrame aggregations and joins. Per-user work is done by
pre-aggregating on fine keys first (user, context, visit time), so a single
account that holds a large share of the feed is spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travelfeat.functions.dates import as_date, date_lit, epoch_millis_to_date, lead_bucket
from travelfeat.functions.rows import distinct_rows
from travelfeat.functions.stats import entropy_and_mode, multi_entropy

RUN_DATE = _dt.date(2026, 3, 1)
INTENT_DAYS = 14

USER = ["uuid", "profile_type"]
SECTOR = ["uuid", "source", "destination"]
CONTEXT = ["uuid", "source", "destination", "pax_adult", "pax_child",
           "from_date", "to_date", "journey_type"]
TRIP_KEY = ["uuid", "profile_type", "source", "destination", "pax_adult", "pax_child",
            "from_date", "to_date", "journey_type"]
PAGEVIEWS = ["listing_pageviews", "review_pageviews", "pre_booking_pageviews", "booking_pageviews"]


def window_bounds(run_date=RUN_DATE, start_date=None, days: int = INTENT_DAYS):
    run = as_date(run_date)
    start = as_date(start_date) if start_date is not None else run - _dt.timedelta(days=days)
    return start, run


def search_scope(search: DataFrame, run_date=RUN_DATE, start_date=None) -> DataFrame:
    """Rows a run uses: personal profiles, 'A::B' contexts, start <= day < run.

    The day filter is on the partition column, so it prunes files; exact
    repeated rows are kept once.
    """
    start, run = window_bounds(run_date, start_date)
    rows = (search
            .where((F.col("date_part") >= date_lit(start)) & (F.col("date_part") < date_lit(run)))
            .where(F.lower("minimal_sc").contains("::"))
            .where(F.lower("profile_type") == "personal"))
    return distinct_rows(rows)


def funnel_pageviews(funnel_map) -> dict:
    """Page views by funnel stage from the funnel-count map.

    Keys match exactly; a missing key or a null value counts as absent.
    listing: first of listing, collections, COLLECTIONS; review: review +
    traveller; pre-booking: payment + first of seatmap, ancillary,
    roomSelection; booking: first of acme_booking, booking.
    """
    def get(key):
        return F.try_element_at(funnel_map, F.lit(key))

    zero = F.lit(0).cast("bigint")
    return {
        "listing_pageviews": F.coalesce(get("listing"), get("collections"), get("COLLECTIONS"), zero),
        "review_pageviews": F.coalesce(get("review"), zero) + F.coalesce(get("traveller"), zero),
        "pre_booking_pageviews": F.coalesce(get("payment"), zero)
        + F.coalesce(get("seatmap"), get("ancillary"), get("roomSelection"), zero),
        "booking_pageviews": F.coalesce(get("acme_booking"), get("booking"), zero),
    }


def booked_flag(total_bookings):
    return F.when(total_bookings > 0, F.lit(1)).otherwise(F.lit(0))


def search_row_funnel(scoped: DataFrame) -> DataFrame:
    """Per scoped row: lower-cased lob, the four page-view counts and a booked flag."""
    return scoped.select(
        "uuid", "profile_type", F.lower("lob_name").alias("lob"), "date_part", "minimal_sc",
        "min_visit_start_time",
        *[c.alias(n) for n, c in funnel_pageviews(F.col("total_funnel_counts")).items()],
        booked_flag(F.col("total_bookings")).alias("if_booked"))


def split_sector(minimal_sc, depth_struct):
    """(source, destination) of a context 'A::B[::...]'; 'DF' takes the searched city."""
    parts = F.split(minimal_sc, "::")
    source = F.get(parts, 0)
    second = F.get(parts, 1)
    destination = F.when(second == "DF", depth_struct.getField("to_loc").getField("id")).otherwise(second)
    return source, destination


def sector_columns(scoped: DataFrame) -> DataFrame:
    """Scoped rows of all lobs, their nested columns replaced by the sector, trip and page-view columns that later steps use."""
    sc = F.col("max_depth_sc")
    source, destination = split_sector(F.col("minimal_sc"), sc)
    return scoped.select(
        "uuid", "profile_type", "lob_name", "date_part", "minimal_sc", "min_visit_start_time",
        source.alias("source"), destination.alias("destination"),
        sc.getField("pax_adult").alias("pax_adult"), sc.getField("pax_child").alias("pax_child"),
        sc.getField("from_date").alias("from_date"), sc.getField("to_date").alias("to_date"),
        sc.getField("journey_type").alias("journey_type"),
        "hit_counts", "max_funnel_depth",
        *[c.alias(n) for n, c in funnel_pageviews(F.col("total_funnel_counts")).items()],
        booked_flag(F.col("total_bookings")).alias("if_booked"))


def rows_with_sector(rows: DataFrame, lob: str = "df") -> DataFrame:
    """Rows of one lob, taken from ``sector_columns``, whose source and destination are both known and differ."""
    return rows.where((F.lower("lob_name") == lob) & F.col("source").isNotNull() & F.col("destination").isNotNull()
                      & (F.col("source") != F.col("destination"))).drop("lob_name")


def flight_rows(scoped: DataFrame, lob: str = "df") -> DataFrame:
    """Scoped rows of one lob split into sectors, with every column later steps use.

    Only rows whose source and destination are both known and differ stay.
    """
    return rows_with_sector(sector_columns(scoped), lob)


def context_split(flights: DataFrame) -> DataFrame:
    return flights.select("uuid", "profile_type", "date_part", "minimal_sc",
                          "min_visit_start_time", "source", "destination")


def _first_booking(booked: str) -> dict:
    """Aggregates of a sector: earliest booked visit time, and whether a booked
    row has no time (such rows sort first, so they flag the whole sector)."""
    t = F.col("min_visit_start_time")
    return {"__first_booked": F.min(F.when(F.col(booked) == 1, t)),
            "__booked_untimed": F.max(F.when((F.col(booked) == 1) & t.isNull(), F.lit(1)))}


def _sector_flag():
    t = F.col("min_visit_start_time")
    untimed = F.coalesce(F.col("__booked_untimed"), F.lit(0))
    timed = F.when(t.isNotNull() & (F.col("__first_booked") <= t), F.lit(1)).otherwise(F.lit(0))
    return F.greatest(untimed, timed)


def booked_flags(flights: DataFrame) -> DataFrame:
    """Per flight row: its own booked flag, the running sector flag and the context flag.

    if_booked_sector is 1 once the user's sector has a booked row at or before
    this visit time (peers included, null times first). It equals a running
    max, but is computed from a per-sector aggregate joined back, so a hot
    sector is pre-aggregated instead of sorted in one task. if_booked_sc is 1
    if a row of the same context and the same visit time is booked; only
    booked contexts are looked up.
    """
    firsts = flights.groupBy(*SECTOR).agg(*[column.alias(name) for name, column in _first_booking("if_booked").items()])
    moment = [*CONTEXT, "min_visit_start_time"]
    booked = flights.where("if_booked = 1").select(*[F.col(c).alias(f"__{c}") for c in moment]).distinct()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in moment])
    out = (flights.join(booked.withColumn("__booked", F.lit(1)), same, "left")
           .withColumn("if_booked_sc", F.coalesce("__booked", F.lit(0)))
           .join(firsts, SECTOR, "left")
           .withColumn("if_booked_sector", _sector_flag()))
    return out.select("uuid", "profile_type", "source", "destination", "min_visit_start_time",
                      "if_booked", "if_booked_sector", "if_booked_sc")


def context_rollup(flights: DataFrame) -> DataFrame:
    """One row per user search context and (if_booked_sc, if_booked_sector).

    Rows sharing a context and a visit time are collapsed first; both flags
    are constant on such a group, so the flags are derived on the collapsed
    rows and the final roll-up sums partial sums. Every step groups by the
    sector and more, so rows are moved once, to their sector, and sorted once.
    """
    t = "min_visit_start_time"
    collapsed = flights.repartition(*SECTOR).groupBy(*CONTEXT, t, "profile_type").agg(
        F.sum("hit_counts").alias("hit_counts"),
        F.max("max_funnel_depth").alias("max_funnel_depth"),
        *[F.sum(c).alias(c) for c in PAGEVIEWS],
        F.max("if_booked").alias("__booked"))
    sector = Window.partitionBy(*SECTOR)
    flagged = (collapsed.withColumn("if_booked_sc", F.max("__booked").over(Window.partitionBy(*CONTEXT, t)))
               .withColumns({name: column.over(sector) for name, column in _first_booking("__booked").items()})
               .withColumn("if_booked_sector", _sector_flag()))
    rolled = flagged.groupBy(*TRIP_KEY, "if_booked_sc", "if_booked_sector").agg(
        F.sum("hit_counts").alias("hit_counts"),
        F.max("max_funnel_depth").alias("max_funnel_depth"),
        *[F.sum(c).alias(c) for c in PAGEVIEWS],
        F.min(t).alias("first_visit"))
    return rolled.select(*TRIP_KEY, "if_booked_sc", "if_booked_sector", "hit_counts",
                         "max_funnel_depth", *PAGEVIEWS, "first_visit")


def open_trips(rollup: DataFrame) -> DataFrame:
    """Unbooked contexts (if_booked_sc = 0) folded into one row per trip.

    Unknown dates, hits and depth become 0 and a missing journey type 'ow'
    before grouping, so such contexts merge with their filled twins.
    """
    filled = rollup.where(F.col("if_booked_sc") == 0).select(
        "uuid", "profile_type", "source", "destination", "pax_adult", "pax_child",
        F.coalesce("from_date", F.lit(0).cast("bigint")).alias("from_date"),
        F.coalesce("to_date", F.lit(0).cast("bigint")).alias("to_date"),
        F.coalesce("journey_type", F.lit("ow")).alias("journey_type"),
        F.coalesce("hit_counts", F.lit(0).cast("bigint")).alias("hit_counts"),
        F.coalesce("max_funnel_depth", F.lit(0)).alias("max_funnel_depth"),
        "if_booked_sector", *PAGEVIEWS, "first_visit")
    trips = filled.groupBy(*TRIP_KEY).agg(
        F.sum("hit_counts").alias("hit_counts"),
        F.max("max_funnel_depth").alias("funnel_depth"),
        F.max("if_booked_sector").alias("if_booked_sector"),
        *[F.sum(c).alias(c) for c in PAGEVIEWS],
        F.min("first_visit").alias("first_visit"))
    return trips.select(*TRIP_KEY, "hit_counts", "funnel_depth", "if_booked_sector",
                        *PAGEVIEWS, "first_visit")


ACTIVE_SEARCH_COLUMNS = [
    ("source", "source_active_search", "string"),
    ("destination", "destination_active_search", "string"),
    ("pax_adult", "pax_adult_active_search", "int"),
    ("pax_child", "pax_child_active_search", "int"),
    ("from_date", "from_date_active_search", "bigint"),
    ("to_date", "to_date_active_search", "bigint"),
    ("journey_type", "journey_type_active_search", "string"),
    ("hit_counts", "hit_counts_active_search", "bigint"),
    ("funnel_depth", "funnel_depth_active_search", "int"),
    ("if_booked_sector", "if_booked_sector_active_search", "int"),
    ("listing_pageviews", "listing_pageviews_active_search", "int"),
    ("review_pageviews", "review_pageviews_active_search", "int"),
    ("pre_booking_pageviews", "pre_booking_pageviews_active_search", "int"),
    ("booking_pageviews", "booking_pageviews_active_search", "int"),
]


def max_hit_trip(trips: DataFrame) -> DataFrame:
    """Per user the open trip with most hits, unpacked into *_active_search columns.

    ``max_by`` over a struct keeps every returned field from one trip; the
    ordering key ends with the trip key, so ties resolve the same way on
    every run. ``max_by`` aggregates partially, so a user with many trips is
    reduced map-side.
    """
    trip = F.struct(*[F.col(c) for c, _, _ in ACTIVE_SEARCH_COLUMNS])
    order = F.struct(F.col("hit_counts"), *[F.col(c) for c in TRIP_KEY[2:]])
    best = trips.groupBy(*USER).agg(
        F.count(F.lit(1)).alias("count_trips_active_search"),
        F.max_by(trip, order).alias("__trip"))
    return best.select(*USER, "count_trips_active_search",
                       *[F.col("__trip").getField(c).cast(t).alias(n)
                         for c, n, t in ACTIVE_SEARCH_COLUMNS])


def user_funnel_totals(rollup: DataFrame) -> DataFrame:
    """Per user, page-view totals over all flight contexts, booked or open; flight rows give the same totals as their roll-up."""
    return rollup.groupBy(*USER).agg(
        *[F.sum(c).cast("int").alias(f"total_{c}") for c in PAGEVIEWS])


def lob_entropy_mode(scoped: DataFrame) -> DataFrame:
    """Per user, entropy (nats) of searched lobs over all scoped rows and the usual lob."""
    users = scoped.select(*USER).distinct()
    return users.join(lob_spread(scoped), USER, "left").select(*USER, "entropy_lobs", "most_common_lob")


def lob_spread(scoped: DataFrame) -> DataFrame:
    """The columns of ``lob_entropy_mode`` for users with a known lob."""
    return entropy_and_mode(scoped, USER, F.lower("lob_name"), "entropy_lobs", "most_common_lob")


def destination_tier(trips: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add ``destination_tier`` (1, 2 from the tier table, else 3; null destination null)."""
    dim = (tiers.select(F.col("city_code").alias("destination"), F.col("tier").alias("__tier"))
           .dropDuplicates(["destination"]))
    tier = F.when(F.col("destination").isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(F.col("__tier").try_cast("int"), F.lit(3)))
    return trips.join(dim, "destination", "left").withColumn("destination_tier", tier).drop("__tier")


def search_trip_features(flights: DataFrame, trips: DataFrame, tiers: DataFrame) -> DataFrame:
    """``trip_diversity`` per user with a flight context; users without open trips keep nulls in every column."""
    return flights.select(*USER).distinct().join(trip_diversity(trips, tiers), USER, "left")


def trip_diversity(trips: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per user with an open trip: trip count, entropies of sources, destinations
    and date pairs over open trips, and the usual destination tier."""
    tiered = destination_tier(trips, tiers)
    dates = F.concat_ws(":", F.col("from_date").cast("string"), F.col("to_date").cast("string"))
    stats = multi_entropy(
        tiered, USER,
        values={"entropy_source_active_search": F.col("source"),
                "entropy_destination_active_search": F.col("destination"),
                "entropy_dates_active_search": dates},
        modes={"destination_tier_active_search": F.col("destination_tier")})
    return stats.select(
        *USER,
        F.col("__n_entropy_dates_active_search").cast("bigint").alias("count_trips_active_search"),
        "entropy_source_active_search", "entropy_destination_active_search",
        "entropy_dates_active_search",
        F.col("destination_tier_active_search").cast("int").alias("destination_tier_active_search"))


def lead_time_bucket(cohort_users: DataFrame, trips: DataFrame, run_date=RUN_DATE) -> DataFrame:
    """Per cohort user and open trip: days from the run date to the trip start and its bucket."""
    run = date_lit(as_date(run_date))
    users = cohort_users.select(*USER).distinct()
    joined = users.join(trips.select(*USER, "source", "destination", "from_date", "to_date"),
                        USER, "left")
    ap = F.datediff(epoch_millis_to_date(F.col("from_date")), run)
    return joined.select(*USER, "source", "destination", "from_date", "to_date",
                         ap.alias("search_ap"),
                         lead_bucket(ap, F.col("from_date")).alias("search_ap_window"))

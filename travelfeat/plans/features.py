"""The daily user feature view of the booking-history / active-intent cohort,
its backfill into a dated table, historical reads and the latest-row export
for online lookups.

A feature view is a named function of its input tables and a run date that
returns one row per entity (uuid, profile_type, lob, date_part). Scheduling
is a loop over run dates; storage is a Parquet table partitioned by
date_part in which each run replaces only its own day.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelfeat.functions.dates import as_date, date_lit, epoch_millis_to_date, lead_bucket
from travelfeat.functions.rows import row_key_columns
from travelfeat.operators import bookings as B
from travelfeat.operators import search as S
from travelfeat.operators import trends as TR
from travelfeat.operators import users as U
from travelfeat.operators.analytics import search_activity_counts
from travelfeat.operators.attributes import ATTRIBUTES, last_known_attributes
from travelfeat.session import materialize
from travelfeat.sources.online import publish_changes
from travelfeat.sources.sinks import current_partitions, read_partitions, write_partitions

ENTITY_KEYS = ["uuid", "profile_type"]
BASE_IDENTIFIERS = ["uuid", "profile_type", "date_part"]

# Feature names of the cohort 0_1 view, in the order the model expects them.
# One name of that list, a booking count of an outside system, has no source.
FEATURE_COLUMNS = [
    "lob", "affluence_level", "notification_enabled", "flavour_device", "is_mobile_verified",
    "user_type", "last_searched_recency", "day_counts", "session_counts", "time_spent",
    "hit_counts", "avg_distance", "avg_los", "avg_sc_counts", "common_pax_adult",
    "common_pax_child", "ap", "cross_lob_probs", "sector_to_lob_probs", "app_age",
    "if_last_searched_df", "if_last_searched_dh", "home_tier", "home_town", "loyalty_tier",
    "total_listing_pageviews", "total_review_pageviews", "total_pre_booking_pageviews",
    "total_booking_pageviews", "listing_pageviews_active_search",
    "review_pageviews_active_search", "pre_booking_pageviews_active_search", "search_ap_window",
    "entropy_lobs", "count_trips_active_search", "destination_tier_active_search",
    "entropy_source_active_search", "entropy_destination_active_search",
    "entropy_dates_active_search", "journey_type_active_search", "hit_counts_active_search",
    "funnel_depth_active_search", "if_booked_sector_active_search", "last_visit_time",
    "max_hit_trip_active_search", "user_last_booked_recency", "avg_atv_last_3_months",
    "count_bookings_last_3_months", "last_booked_lobs", "user_last_lob_booked_recency",
    *ATTRIBUTES,
]

# Further computed columns kept in the view.
EXTRA_COLUMNS = [
    "home_location", "country_code", "last_location", "most_common_lob", "common_pax_infant",
    "if_last_searched_if", "if_last_searched_ih", "if_last_searched_bus",
    "if_last_searched_cabs", "if_last_searched_dhld", "if_last_searched_ihld",
    "if_last_searched_visa", "if_last_searched_acme", "if_last_searched_metro",
    "if_last_searched_rails", "source_active_search", "destination_active_search",
    "pax_adult_active_search", "pax_child_active_search", "from_date_active_search",
    "to_date_active_search", "booking_pageviews_active_search", "search_ap", "has_active_search",
    "attribute_ages",
]


@dataclass
class FeatureInputs:
    """Input tables of the view (already read, not yet filtered); ``booked_days`` comes from ``confirmed_by_day``.

    ``scoped`` may hold the ``scoped_searches`` of a time that covers the windows of all run dates.
    """
    search: DataFrame
    profiles: DataFrame
    city_countries: DataFrame
    city_tiers: DataFrame
    sector_trends: DataFrame
    booked_days: DataFrame
    attributes: DataFrame
    scoped: DataFrame | None = None

    def for_many_days(self, days: list[_dt.date]) -> FeatureInputs:
        """The same inputs, with bookings counted and searches scoped once instead of anew for each of ``days``."""
        searched = {day for run in days for day in days_between(*S.window_bounds(run))}
        return replace(self, booked_days=materialize(self.booked_days, "booked-days"),
                       scoped=scoped_searches(self.search.where(F.col("date_part").isin(searched)), max(days), min(searched)))


def one_country_per_city(mapper: DataFrame) -> DataFrame:
    """Resolve cities mapped to several countries to one (smallest non-null code),
    so the user join cannot multiply rows."""
    return mapper.groupBy("home_location").agg(
        F.coalesce(F.min("country_code"), F.lit(None).cast("string")).alias("country_code"))


def one_version_per_user(rows: DataFrame) -> DataFrame:
    """One row per (uuid, profile_type, lob, date_part): of several versions the one with the highest
    app_age, then by a hash of the row, so reruns agree."""
    keys = [*ENTITY_KEYS, "lob", "date_part"]
    others = [c for c in rows.columns if c not in keys]
    comparable, columns = row_key_columns(rows)
    latest = F.max_by(F.struct(*others), F.struct("app_age", F.xxhash64(*columns)))
    return comparable.repartition(*ENTITY_KEYS).groupBy(*keys).agg(latest.alias("version")).select(*keys, "version.*").select(*rows.columns)


def search_features(search: DataFrame, tiers: DataFrame, run_date, start_date=None, lob: str = "df") -> DataFrame:
    """All per-user search features of the window, one row per (uuid, profile_type)."""
    return features_of_searches(scoped_searches(search, run_date, start_date), tiers, lob)


def scoped_searches(search: DataFrame, run_date, start_date=None) -> DataFrame:
    """The scoped rows of [start_date, run_date) with the columns that search features use, written once to shared storage."""
    return materialize(S.sector_columns(S.search_scope(search, run_date, start_date)), "scoped")


def features_of_searches(scoped: DataFrame, tiers: DataFrame, lob: str = "df") -> DataFrame:
    """All per-user features of ``scoped_searches``, one row per (uuid, profile_type).

    Every part is an aggregation keyed by (uuid, profile_type), so the joins
    between them line up on the same hash partitioning. The trips feed two
    branches, so they are written once to shared storage too.
    """
    flights = S.rows_with_sector(scoped, lob)
    trips = materialize(S.open_trips(S.context_rollup(flights)), "trips")
    activity = search_activity_counts(scoped)
    best = S.max_hit_trip(trips).drop("count_trips_active_search")
    out = (activity.join(S.lob_spread(scoped), ENTITY_KEYS, "left")
           .select(*ENTITY_KEYS, "entropy_lobs", "most_common_lob", *[c for c in activity.columns if c not in ENTITY_KEYS])
           .join(S.user_funnel_totals(flights), ENTITY_KEYS, "left")
           .join(S.trip_diversity(trips, tiers), ENTITY_KEYS, "left")
           .join(best, ENTITY_KEYS, "left"))
    trip_fields = [c for _, c, _ in S.ACTIVE_SEARCH_COLUMNS]
    return out.withColumn(
        "max_hit_trip_active_search",
        F.when(F.col("source_active_search").isNotNull(),
               F.struct(*[F.col(c).alias(c.replace("_active_search", "")) for c in trip_fields])))


def user_features_0_1(inputs: FeatureInputs, run_date=S.RUN_DATE, start_date=None,
                      lob: str = "df", strict: bool = False) -> DataFrame:
    """One feature row per user of the cohort on ``run_date``.

    Profile enrichment (home tier, lob one-hot, fills, trend and cross-lob
    maps) is joined with the search features of [start_date, run_date), the
    booking features and each user attribute's last known value. User rows
    are wide, so they are moved once, to their (uuid, profile_type), and all
    else comes to them: either by these keys or as a table small enough to
    send to all tasks.
    """
    run = as_date(run_date)
    snapshot = U.snapshot_rows(inputs.profiles, run, lob)
    users = one_version_per_user(snapshot)
    mapper = one_country_per_city(U.city_country_mapper(inputs.city_countries))
    enriched = U.home_location_tier(users, mapper, inputs.city_tiers)
    fills = U.recency_fill_columns()
    fills["last_searched_recency"] = fills.pop("recency")
    enriched = enriched.withColumns({**U.last_searched_onehot_columns(), **fills})
    prior = TR.lob_prior(inputs.sector_trends.where(F.col("date_part") == date_lit(run)))
    enriched = U.user_trend_probs(enriched, inputs.sector_trends, prior, run)
    first, last = S.window_bounds(run, start_date)
    transition = TR.lob_transition(inputs.search.where(
        (F.col("date_part") >= date_lit(first)) & (F.col("date_part") < date_lit(last))))
    # Stored, the maps have a known size when the join is planned.
    maps = materialize(TR.cross_lob_maps(snapshot, transition), "cross-lob")
    enriched = enriched.join(maps, ["lob", "last_searched_lobs"], "left")
    if inputs.scoped is None:
        scoped = scoped_searches(inputs.search, run, start_date)
    else:
        scoped = inputs.scoped.where((F.col("date_part") >= date_lit(first)) & (F.col("date_part") < date_lit(last)))
    feats = features_of_searches(scoped, inputs.city_tiers, lob)
    of_lob = B.days_since_booking_of_lob(inputs.booked_days, lob, run)
    value = B.booking_value_3m(snapshot, inputs.booked_days, run).join(of_lob, "uuid", "left")
    joined = (enriched.join(feats, ENTITY_KEYS, "left").join(value, ENTITY_KEYS, "left")
              .join(last_known_attributes(inputs.attributes, run), ENTITY_KEYS, "left"))
    from_date = F.col("from_date_active_search")
    ap = F.datediff(epoch_millis_to_date(from_date), F.col("date_part"))
    joined = joined.withColumns({
        "search_ap": ap,
        "search_ap_window": lead_bucket(ap, from_date),
        "has_active_search": F.col("source_active_search").isNotNull().cast("int"),
    })
    wanted = BASE_IDENTIFIERS + [c for c in FEATURE_COLUMNS + EXTRA_COLUMNS if c not in BASE_IDENTIFIERS]
    missing = [c for c in wanted if c not in joined.columns]
    if missing and strict:
        raise ValueError(f"feature columns missing: {missing}")
    return joined.select(*[c for c in wanted if c in joined.columns])


def booking_features_0_1(profiles: DataFrame, bookings: DataFrame, run_date=S.RUN_DATE, lob: str = "df") -> DataFrame:
    """The booking side of the cohort's features, one row per user, without bookings too.

    Recent value and booked lobs, days since the last booking of any lob and
    of the row's own lob, and the bookings per lob of the last six months.
    """
    run = as_date(run_date)
    users = U.users_scope_rows(profiles, run, lob)
    booked_days = B.confirmed_by_day(bookings)
    value = B.booking_value_3m(users, booked_days, run)
    history = B.booking_history_features(bookings, run).select("uuid", "lob_counts")
    of_lob = B.days_since_booking_of_lob(booked_days, lob, run)
    return (value.join(history, "uuid", "left").join(of_lob, "uuid", "left")
            .select(*ENTITY_KEYS, F.lit(lob).alias("lob"), date_lit(run).alias("date_part"),
                    "count_bookings_last_3_months", "avg_atv_last_3_months", "last_booked_lobs",
                    "user_last_booked_recency", "user_last_lob_booked_recency", "lob_counts"))


def days_between(start, end) -> list[_dt.date]:
    """Every day of [start, end]."""
    first = as_date(start)
    return [first + _dt.timedelta(days=k) for k in range((as_date(end) - first).days + 1)]


@dataclass
class FeatureView:
    """A named daily feature function and the table it is stored in.

    ``prepare`` gets the inputs and the days before several days are computed, to do once what all of them need.
    """
    name: str
    compute: Callable[..., DataFrame]
    entity: list[str] = field(default_factory=lambda: ["uuid", "profile_type", "lob"])
    timestamp_col: str = "date_part"
    online: bool = False
    description: str = ""
    prepare: Callable = lambda inputs, days: inputs

    def run(self, inputs, run_date) -> DataFrame:
        """Compute one day without storing it."""
        return self.compute(inputs, run_date)

    def backfill(self, inputs, start, end, path: str) -> list[_dt.date]:
        """Compute every day of [start, end] and store each as its own partition."""
        days = days_between(start, end)
        self._store(inputs, days, path)
        return days

    def _store(self, inputs, days: list[_dt.date], path: str) -> None:
        if len(days) > 1:
            inputs = self.prepare(inputs, days)
        for day in days:
            write_partitions(self.run(inputs, day), path, self.timestamp_col, [day], alone=True)

    def publish(self, inputs, run_date, path: str) -> dict[str, int]:
        """Bring the view's online lookup table to the rows of ``run_date``; how many keys were added, changed and removed."""
        if not self.online:
            raise ValueError(f"feature view {self.name} is not served online")
        return publish_changes(self.run(inputs, run_date), path, self.entity)

    def complete(self, spark: SparkSession, inputs, start, end, path: str) -> None:
        """Compute and store the days of [start, end] that the table at ``path`` lacks."""
        stored = current_partitions(spark, path)
        self._store(inputs, [day for day in days_between(start, end) if str(day) not in stored], path)


def historical_features(spark: SparkSession, path: str, start_date, end_date=None) -> DataFrame:
    """Stored feature rows from ``start_date`` on (partition-pruned read)."""
    df = read_partitions(spark, path, "date_part").where(F.col("date_part") >= date_lit(as_date(start_date)))
    if end_date is not None:
        df = df.where(F.col("date_part") <= date_lit(as_date(end_date)))
    return df


def latest_per_entity(df: DataFrame, keys: list[str], time_col: str = "date_part",
                      tiebreak: list[str] | None = None) -> DataFrame:
    """Latest row per entity key, every column taken from that one row.

    ``max_by`` over the whole row aggregates partially, so a key with many
    snapshots is reduced map-side; ``tiebreak`` columns order rows of equal
    time, making the choice repeatable.
    """
    others = [c for c in df.columns if c not in keys]
    order = F.struct(F.col(time_col), *[F.col(c) for c in (tiebreak or [])])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("__row"))
    return best.select(*keys, *[F.col("__row").getField(c).alias(c) for c in others]).select(*df.columns)

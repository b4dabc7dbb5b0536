"""Runnable jobs: each takes a session and the folder holding the input tables
(``<name>.parquet`` per table) and returns the job's result DataFrame.

Jobs use the default run date 2026-03-01 and the 14-day intent window.
Jobs whose result is a stored table write it under ``session.table_root`` and
return the stored table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelfeat.functions.rows import distinct_rows
from travelfeat.operators import analytics as A
from travelfeat.operators import bookings as B
from travelfeat.operators import cohorts as C
from travelfeat.operators import graph as G
from travelfeat.operators import quality as Q
from travelfeat.operators import search as S
from travelfeat.operators import trends as TR
from travelfeat.operators import users as U
from travelfeat.operators.feed_summaries import feed_shift, update_summaries
from travelfeat.operators.recommendations import destination_recommendations as destinations_to_suggest
from travelfeat.plans import features as FV
from travelfeat.plans.next_lob import next_lob_scores
from travelfeat.plans.service import FeatureService, ServedView, features_at
from travelfeat.session import ensure_utc, table_root
from travelfeat.sources.online import read_published
from travelfeat.sources.sinks import current_partitions, read_partitions, write_partitions
from travelfeat.sources.tables import latest_snapshot, read_dated, read_table, table_path

RUN = S.RUN_DATE


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


# search pipeline ---------------------------------------------------------

def search_scope(spark, root):
    return S.search_scope(_t(spark, root, "search_contexts"), RUN)


def search_row_funnel(spark, root):
    return S.search_row_funnel(search_scope(spark, root))


def _flights(spark, root):
    return S.flight_rows(search_scope(spark, root))


def context_split(spark, root):
    return S.context_split(_flights(spark, root))


def lob_entropy_mode(spark, root):
    return S.lob_entropy_mode(search_scope(spark, root))


def booked_flags(spark, root):
    return S.booked_flags(_flights(spark, root))


def context_rollup(spark, root):
    return S.context_rollup(_flights(spark, root))


def open_trips(spark, root):
    return S.open_trips(context_rollup(spark, root))


def max_hit_trip(spark, root):
    return S.max_hit_trip(open_trips(spark, root))


def user_funnel_totals(spark, root):
    return S.user_funnel_totals(context_rollup(spark, root))


def search_trip_features(spark, root):
    flights = _flights(spark, root)
    trips = S.open_trips(S.context_rollup(flights))
    return S.search_trip_features(flights, trips, _t(spark, root, "city_tiers"))


def lead_time_bucket(spark, root):
    users = U.users_scope_rows(_t(spark, root, "user_profiles"), RUN)
    return S.lead_time_bucket(users, open_trips(spark, root), RUN)


def search_activity_counts(spark, root):
    return A.search_activity_counts(search_scope(spark, root))


def drop_off_users(spark, root):
    return A.drop_off_users(context_rollup(spark, root))


# profile side ------------------------------------------------------------

def _users(spark, root):
    return U.users_scope_rows(_t(spark, root, "user_profiles"), RUN)


def users_scope(spark, root):
    return U.users_scope(_t(spark, root, "user_profiles"), RUN)


def city_country_mapper(spark, root):
    """The mapper; cities with several countries are reported in table ``city_country_conflicts`` beside it."""
    report = f"{table_root(spark)}/city_country_conflicts/{_stream_tag(spark, root)}"
    write_partitions(city_country_conflicts(spark, root), report)
    return U.city_country_mapper(_t(spark, root, "city_countries"))


def city_country_conflicts(spark, root):
    return U.city_country_conflicts(_t(spark, root, "city_countries"))


def home_location_tier(spark, root):
    users = _users(spark, root)
    mapper = U.city_country_mapper(_t(spark, root, "city_countries"))
    out = U.home_location_tier(users, mapper, _t(spark, root, "city_tiers"))
    return out.select("uuid", "profile_type", "home_location", "country_code", "home_town", "home_tier")


def last_searched_onehot(spark, root):
    return U.last_searched_onehot(_users(spark, root))


def user_recency_fills(spark, root):
    return U.user_recency_fills(_users(spark, root))


def session_city_counts(spark, root):
    return U.session_city_counts(_users(spark, root))


def home_city_weight(spark, root):
    return U.home_city_weight(_users(spark, root))


def lob_booking_count_map(spark, root):
    return U.lob_booking_count_map(_users(spark, root))


def lob_prior(spark, root):
    return TR.lob_prior(_t(spark, root, "sector_trends"))


def user_trend_probs(spark, root):
    trends = _t(spark, root, "sector_trends")
    out = U.user_trend_probs(_users(spark, root), trends, TR.lob_prior(trends), RUN)
    return out.select("uuid", "profile_type", "lob", "last_location", "sector_to_lob_probs")


def lob_transition(spark, root):
    return TR.lob_transition(_t(spark, root, "search_contexts"))


def cross_lob_probs(spark, root):
    out = TR.cross_lob_probs(_users(spark, root), lob_transition(spark, root))
    return out.select("uuid", "profile_type", "lob", "cross_lob_probs")


def sector_trend_build(spark, root):
    built = TR.sector_trend_build(_t(spark, root, "search_contexts"))
    path = f"{table_root(spark)}/sector_trends_built/{_stream_tag(spark, root)}"
    write_partitions(built, path, "date_part")
    return read_partitions(spark, path, "date_part").select("last_location", "lob", "date_part", "sector_to_lob_probs")


def sector_trend_refresh(spark, root, day=RUN):
    """The built trend table after searches of ``day`` arrived: only the week up to it is read and rebuilt."""
    path = f"{table_root(spark)}/sector_trends_built/{_stream_tag(spark, root)}"
    if not current_partitions(spark, path):
        sector_trend_build(spark, root)
    return TR.extend_trends(spark, _t(spark, root, "search_contexts"), day, path)


def trend_map_check(spark, root):
    return TR.trend_map_check(_t(spark, root, "sector_trends"))


# general analytics -------------------------------------------------------

def lob_normalise(spark, root):
    return A.lob_normalise(_t(spark, root, "search_contexts"))


def parse_travel_date(spark, root):
    return A.parse_travel_date(_t(spark, root, "search_contexts"))


def distinct_searchers_approx(spark, root):
    return A.distinct_searchers_approx(_t(spark, root, "search_contexts"))


def hit_count_quantiles_approx(spark, root):
    return A.hit_count_quantiles_approx(_t(spark, root, "search_contexts"))


def heavy_hitter_sectors_approx(spark, root):
    return A.heavy_hitter_sectors(_t(spark, root, "search_contexts"))


def top_sectors_by_lob(spark, root):
    return A.top_sectors_by_lob(_t(spark, root, "search_contexts"), RUN)


def search_lead_histogram(spark, root):
    return A.search_lead_histogram(_t(spark, root, "search_contexts"))


def funnel_conversion_by_lob_day(spark, root):
    return A.funnel_conversion_by_lob_day(_t(spark, root, "search_contexts"))


def sector_demand_daily(spark, root):
    return A.sector_demand_daily(_t(spark, root, "search_contexts"))


def search_to_booking_match(spark, root):
    return A.search_to_booking_match(_t(spark, root, "bookings"), _t(spark, root, "search_contexts"))


def lob_markov_stationary(spark, root):
    trans = lob_transition(spark, root)
    edges = trans.select(F.col("lob").alias("src"), F.col("next_lob").alias("dst"), F.col("prob").alias("w"))
    return G.stationary_rank(edges, node_name="lob", rank_name="share")


def city_sector_rank(spark, root):
    search = _t(spark, root, "search_contexts").where(F.col("minimal_sc").contains("::"))
    src, dst = A.first_two_pieces(F.col("minimal_sc"))
    pairs = (search.select(src.alias("src"), dst.alias("dst"), "uuid")
             .where((F.col("src") != F.col("dst")) & (F.col("src") != "") & (F.col("dst") != "")))
    edges = pairs.groupBy("src", "dst").agg(F.count_distinct("uuid").cast("double").alias("w"))
    return G.stationary_rank(edges, node_name="city", rank_name="rank")


def destination_recommendations(spark, root):
    return destinations_to_suggest(context_split(spark, root))


# quality -----------------------------------------------------------------

def search_feed_shift(spark, root):
    """Each day of the feed against the week before it, from summaries that are stored once per day."""
    path = f"{table_root(spark)}/search_summaries/{_stream_tag(spark, root)}"
    return feed_shift(update_summaries(spark, _t(spark, root, "search_contexts"), path))


def entity_key_check(spark, root):
    return Q.entity_key_check(_t(spark, root, "user_profiles"))


def source_sanity_checks(spark, root):
    return Q.source_sanity_checks(_t(spark, root, "search_contexts"))


def funnel_key_census(spark, root):
    return Q.funnel_key_census(_t(spark, root, "search_contexts"))


def profile_null_rates(spark, root):
    return Q.profile_null_rates(_t(spark, root, "user_profiles"))


def profile_changes(spark, root):
    return Q.profile_changes(_t(spark, root, "user_profiles"))


def hot_user_skew_report(spark, root):
    return Q.hot_user_skew_report(_t(spark, root, "search_contexts"))


def feature_drift_psi(spark, root):
    return Q.feature_drift_psi(_t(spark, root, "user_profiles"))


# bookings ----------------------------------------------------------------

def booking_revenue_by_lob_day(spark, root):
    return B.booking_revenue_by_lob_day(_t(spark, root, "bookings"))


def booking_cancellation_rates(spark, root):
    return B.booking_cancellation_rates(_t(spark, root, "bookings"))


def booking_lead_quantiles_approx(spark, root):
    return B.booking_lead_quantiles(_t(spark, root, "bookings"))


def booking_history_features(spark, root):
    return B.booking_history_features(_t(spark, root, "bookings"), RUN)


def booking_value_3m(spark, root):
    return B.booking_value_3m(_users(spark, root), B.confirmed_by_day(_t(spark, root, "bookings")), RUN)


def last_booking_as_of(spark, root):
    return B.last_booking_as_of(_t(spark, root, "user_profiles"), _t(spark, root, "bookings"))


# cohorts -----------------------------------------------------------------

def cohort_assignment(spark, root):
    return C.cohort_assignment(_t(spark, root, "search_contexts"), _t(spark, root, "bookings"),
                               _t(spark, root, "user_profiles"), RUN)


def cohort_sizes(spark, root):
    return C.cohort_sizes(cohort_assignment(spark, root))


def cohort_moves_weekly(spark, root):
    return C.cohort_moves_weekly(_t(spark, root, "search_contexts"), _t(spark, root, "bookings"),
                                 _t(spark, root, "user_profiles"), RUN)


def profile_from_searches(spark, root):
    return C.profile_from_searches(_t(spark, root, "search_contexts"), RUN)


# feature view and serving ------------------------------------------------

def feature_inputs(spark, root) -> FV.FeatureInputs:
    return FV.FeatureInputs(
        search=_t(spark, root, "search_contexts"), profiles=_t(spark, root, "user_profiles"),
        city_countries=_t(spark, root, "city_countries"), city_tiers=_t(spark, root, "city_tiers"),
        sector_trends=_t(spark, root, "sector_trends"),
        booked_days=B.confirmed_by_day(_t(spark, root, "bookings")),
        attributes=_t(spark, root, "user_attributes"))


USER_0_1 = FV.FeatureView(
    name="user_0_1", compute=FV.user_features_0_1, online=True, prepare=FV.FeatureInputs.for_many_days,
    description="Users with booking history and active intent: profile and 14-day search features.")


def user_features_0_1(spark, root):
    return USER_0_1.run(feature_inputs(spark, root), RUN)


def feature_backfill(spark, root, start=_dt.date(2026, 2, 26), end=RUN):
    path = f"{table_root(spark)}/user_features_0_1/{_stream_tag(spark, root)}"
    USER_0_1.backfill(feature_inputs(spark, root), start, end, path)
    return FV.historical_features(spark, path, start, end)


def historical_features(spark, root, start=_dt.date(2026, 2, 27)):
    path = f"{table_root(spark)}/user_features_0_1/{_stream_tag(spark, root)}"
    USER_0_1.complete(spark, feature_inputs(spark, root), start, RUN, path)
    return FV.historical_features(spark, path, start)


def propensity_service(spark, root) -> FeatureService:
    """Features of cohort 0_1 for the propensity model: the user view, and the booking view at most a week old."""
    return FeatureService(
        name="user_propensity_0_1", online=True,
        views=[ServedView("user_0_1", user_features_0_1(spark, root)),
               ServedView("booking_0_1", booking_features_0_1(spark, root), max_age_days=7)],
        description="Cohort 0_1 features with the booking side, for the propensity model.")


def feature_service(spark, root):
    return propensity_service(spark, root).to_frame()


def features_at_booking(spark, root, start=_dt.date(2026, 2, 26)):
    """Training rows: what was known about each booker when they booked, from the stored days of the feature view."""
    path = f"{table_root(spark)}/user_features_0_1/{_stream_tag(spark, root)}"
    USER_0_1.complete(spark, feature_inputs(spark, root), start, RUN, path)
    asked = B.unique_bookings(_t(spark, root, "bookings").where(F.col("booked_at") >= F.lit(start))).select(
        "booking_id", "uuid", "profile_type", "booked_at")
    return features_at(spark, path, asked, ["uuid", "profile_type"], time="booked_at")


def latest_profile_per_entity(spark, root):
    latest = FV.latest_per_entity(_t(spark, root, "user_profiles"), ["uuid", "profile_type", "lob"],
                                  tiebreak=["app_age"])
    path = f"{table_root(spark)}/online/latest_profile/{_stream_tag(spark, root)}"
    write_partitions(latest, path)
    return read_partitions(spark, path)


def online_user_features(spark, root):
    """The run date's feature rows in the lookup table of the view, which stays readable while it is replaced."""
    path = f"{table_root(spark)}/online/{USER_0_1.name}/{_stream_tag(spark, root)}"
    USER_0_1.publish(feature_inputs(spark, root), RUN, path)
    return read_published(spark, path, USER_0_1.entity)


def booking_features_0_1(spark, root):
    return FV.booking_features_0_1(_t(spark, root, "user_profiles"), _t(spark, root, "bookings"), RUN)


def latest_snapshot_read(spark, root, name="sector_trends"):
    """Distinct rows of the newest day of any table with a ``date_part``."""
    ensure_utc(spark)
    return distinct_rows(latest_snapshot(read_dated(spark, table_path(root, name))))


# streaming ---------------------------------------------------------------

def _stream_tag(spark, root):
    """Stores and streams are keyed by input folder and output root, so a run
    against other inputs starts from a fresh table and checkpoint."""
    import hashlib
    return hashlib.sha1(f"{root}|{table_root(spark)}".encode()).hexdigest()[:12]


def _stream_out(spark, root, name):
    return f"{table_root(spark)}/streams/{name}/{_stream_tag(spark, root)}"


def _stream_checkpoint(spark, root, name):
    from travelfeat.session import checkpoint_root
    return f"{checkpoint_root(spark)}/streams/{name}/{_stream_tag(spark, root)}"


def _run_stream(spark, root, name, table, fn):
    out = _stream_out(spark, root, name)
    return fn(spark, table_path(root, table), out, checkpoint=_stream_checkpoint(spark, root, name))


def search_stream_rollup(spark, root):
    from travelfeat.streaming import jobs as SJ
    return _run_stream(spark, root, "search_stream_rollup", "search_contexts", SJ.search_stream_rollup)


def hourly_search_windows(spark, root):
    from travelfeat.streaming import jobs as SJ
    return _run_stream(spark, root, "hourly_search_windows", "search_contexts", SJ.hourly_search_windows)


def search_session_windows(spark, root):
    from travelfeat.streaming.sessions import COLUMNS, search_session_windows as sessions
    return _run_stream(spark, root, "search_session_windows", "search_contexts", sessions).select(*COLUMNS)


def booking_stream_dedupe(spark, root):
    from travelfeat.streaming import jobs as SJ
    return _run_stream(spark, root, "booking_stream_dedupe", "bookings", SJ.booking_stream_dedupe)


def user_booking_state_upsert(spark, root):
    from travelfeat.streaming import jobs as SJ
    return _run_stream(spark, root, "user_booking_state_upsert", "bookings", SJ.user_booking_state_upsert)


# ingest and table maintenance --------------------------------------------

def search_ingest(spark, root):
    from travelfeat.sources.ingest import search_ingest as ingest
    store = f"{table_root(spark)}/ingest/search/{_stream_tag(spark, root)}"
    out = ingest(spark, table_path(root, "search_contexts"), store)
    return out["accepted"].select(*read_table(spark, root, "search_contexts").columns)


def stored_table_upkeep(spark, root, min_age=0):
    """Load the search feed twice, free the files of the first load, and report each day's rows and disk use."""
    from travelfeat.sources.ingest import search_ingest as ingest
    from travelfeat.sources.upkeep import disk_use, free_replaced
    store = f"{table_root(spark)}/upkeep/search/{_stream_tag(spark, root)}"
    for _ in range(2):
        ingest(spark, table_path(root, "search_contexts"), store)
    for name in ("accepted", "quarantine", "summary"):
        free_replaced(spark, f"{store}/{name}", "date_part", min_age)
    return disk_use(spark, f"{store}/accepted", "date_part")


def profile_ingest(spark, root):
    from travelfeat.sources.ingest import profile_ingest as ingest
    store = f"{table_root(spark)}/ingest/profiles/{_stream_tag(spark, root)}"
    out = ingest(spark, table_path(root, "user_profiles"), store)
    return out["accepted"].select(*read_table(spark, root, "user_profiles").columns, "conflict")


def booking_ingest(spark, root):
    from travelfeat.sources.ingest import booking_ingest as ingest
    store = f"{table_root(spark)}/ingest/bookings/{_stream_tag(spark, root)}"
    out = ingest(spark, table_path(root, "bookings"), store)
    return out.select("booking_id", "uuid", "profile_type", "lob_name", "booked_at", "booking_day",
                      "travel_date", "source_city", "destination_city", "amount", "currency", "status",
                      "pax_count")


def trend_table_upsert(spark, root, day=RUN):
    from travelfeat.operators.trends import upsert_trend_day
    path = f"{table_root(spark)}/trend_store/{_stream_tag(spark, root)}"
    return upsert_trend_day(spark, _t(spark, root, "sector_trends"), _t(spark, root, "search_contexts"),
                            day, path)


# propensity model ----------------------------------------------------------

def propensity_label(spark, root):
    from travelfeat.plans.model import propensity_label as label
    return label(_users(spark, root), _t(spark, root, "bookings"), RUN)


def propensity_model(spark, root):
    from travelfeat.plans.model import train_and_score
    features = user_features_0_1(spark, root)
    labels = propensity_label(spark, root)
    base = f"{table_root(spark)}/propensity/{_stream_tag(spark, root)}"
    return train_and_score(features, labels, RUN, model_path=f"{base}/model",
                           scores_path=f"{base}/scores")


def next_lob_model(spark, root):
    """How likely each cohort user is to search each lob in the week from the run date on."""
    return next_lob_scores(_users(spark, root), _t(spark, root, "search_contexts"), _t(spark, root, "bookings"), RUN,
                           f"{table_root(spark)}/next_lob/{_stream_tag(spark, root)}")


# further jobs ----------------------------------------------------------------

def user_search_features(spark, root):
    """The per-user search block of the feature view on its own, for reuse by other views."""
    return FV.search_features(_t(spark, root, "search_contexts"), _t(spark, root, "city_tiers"), RUN)


def distinct_searchers_sketches(spark, root):
    return A.distinct_searchers_sketches(_t(spark, root, "search_contexts"))

"""Feature view, storage, ingest, merges and the model on the shared tables."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from travelfeat.plans import features as FV
from travelfeat.plans import jobs
from travelfeat.plans.model import holdout_flag


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_feature_view_rows_and_columns(spark, sf):
    df = jobs.user_features_0_1(spark, folder(sf))
    scope = jobs.users_scope(spark, folder(sf)).select("uuid", "profile_type").distinct()
    assert df.count() == scope.count()
    for c in ["entropy_lobs", "count_trips_active_search", "search_ap_window", "home_tier",
              "cross_lob_probs", "sector_to_lob_probs", "max_hit_trip_active_search"]:
        assert c in df.columns
    # Search features agree with the per-part jobs.
    best = {(r.uuid, r.profile_type): r.hit_counts_active_search for r in jobs.max_hit_trip(spark, folder(sf)).collect()}
    for r in df.select("uuid", "profile_type", "hit_counts_active_search").collect():
        assert r.hit_counts_active_search == best.get((r.uuid, r.profile_type))


def test_max_hit_trip_laws(spark):
    trips = jobs.open_trips(spark, folder("sf0.01")).collect()
    by_user = {}
    for t in trips:
        by_user.setdefault((t.uuid, t.profile_type), []).append(t)
    for r in jobs.max_hit_trip(spark, folder("sf0.01")).collect():
        mine = by_user[(r.uuid, r.profile_type)]
        assert r.count_trips_active_search == len(mine)
        assert r.hit_counts_active_search == max(t.hit_counts for t in mine)
        assert any((t.source, t.destination, t.from_date, t.to_date, t.journey_type, t.hit_counts) ==
                   (r.source_active_search, r.destination_active_search, r.from_date_active_search,
                    r.to_date_active_search, r.journey_type_active_search, r.hit_counts_active_search)
                   for t in mine)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_latest_profile_per_entity(spark, sf):
    out = jobs.latest_profile_per_entity(spark, folder(sf))
    con = duckdb.connect()
    path = os.path.join(folder(sf), "user_profiles.parquet")
    keys = con.execute(f"SELECT uuid, profile_type, lob, max(date_part) FROM read_parquet('{path}') GROUP BY 1, 2, 3").fetchall()
    rows = out.collect()
    assert len(rows) == len(keys)
    latest = {(u, p, l): d for u, p, l, d in keys}
    assert all(r.date_part == latest[(r.uuid, r.profile_type, r.lob)] for r in rows)
    versions = {str(tuple(r)) for r in spark.read.parquet(path).collect()}
    assert all(str(tuple(r)) in versions for r in rows)


def test_backfill_then_history_and_service(spark):
    root = folder("sf0.01")
    stored = jobs.feature_backfill(spark, root, start=dt.date(2026, 2, 28), end=dt.date(2026, 3, 1))
    days = sorted(r[0] for r in stored.select("date_part").distinct().collect())
    assert days == [dt.date(2026, 2, 28), dt.date(2026, 3, 1)]
    one_day = stored.where(F.col("date_part") == dt.date(2026, 3, 1)).count()
    assert one_day == jobs.users_scope(spark, root).select("uuid", "profile_type").distinct().count()
    # Rerunning one day leaves the other day's rows unchanged.
    before = stored.where(F.col("date_part") == dt.date(2026, 2, 28)).count()
    jobs.feature_backfill(spark, root, start=dt.date(2026, 3, 1), end=dt.date(2026, 3, 1))
    after = jobs.historical_features(spark, root, start=dt.date(2026, 2, 28))
    assert after.where(F.col("date_part") == dt.date(2026, 2, 28)).count() == before
    service = jobs.feature_service(spark, root)
    assert service.count() == one_day
    assert "avg_atv_last_3_months" in service.columns and "entropy_lobs" in service.columns


def test_search_ingest_is_repeatable(spark):
    root = folder("odd")
    first = sorted(map(str, jobs.search_ingest(spark, root).collect()))
    second = sorted(map(str, jobs.search_ingest(spark, root).collect()))
    assert first == second


def test_profile_ingest_flags_conflicts(spark):
    root = folder("odd")
    accepted = jobs.profile_ingest(spark, root)
    checks = {(r.uuid, r.profile_type, r.lob, r.date_part): r.n_versions
              for r in jobs.entity_key_check(spark, root).collect()}
    for r in accepted.select("uuid", "profile_type", "lob", "date_part", "conflict").collect():
        assert r.conflict == (checks.get((r.uuid, r.profile_type, r.lob, r.date_part), 1) > 1)


def test_booking_ingest_merge_adds_nothing_on_rerun(spark):
    root = folder("odd")
    n1 = jobs.booking_ingest(spark, root).count()
    n2 = jobs.booking_ingest(spark, root).count()
    distinct_ids = spark.read.parquet(os.path.join(root, "bookings.parquet")).select("booking_id").distinct().count()
    assert n1 == n2 == distinct_ids


def test_trend_upsert_replaces_only_its_day(spark):
    root = folder("sf0.01")
    day = dt.date(2026, 3, 1)
    merged = jobs.trend_table_upsert(spark, root)
    first = sorted(map(str, merged.collect()))
    stored = spark.read.parquet(os.path.join(root, "sector_trends.parquet"))
    old = stored.where(F.col("date_part") != day).dropDuplicates(["last_location", "lob", "date_part"])
    assert merged.where(F.col("date_part") != day).count() == old.count()
    rebuilt = jobs.sector_trend_build(spark, root).where(F.col("date_part") == day)
    assert merged.where(F.col("date_part") == day).count() == rebuilt.count()
    again = sorted(map(str, jobs.trend_table_upsert(spark, root).collect()))
    assert again == first


def auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_propensity_model_scores(spark):
    root = folder("sf0.1")
    scores = jobs.propensity_model(spark, root)
    labels = jobs.propensity_label(spark, root)
    held = (scores.join(labels, ["uuid", "profile_type"]).where(holdout_flag())
            .select("score", "label").collect())
    assert all(0.0 <= r.score <= 1.0 for r in held)
    pos = sum(r.label for r in held)
    if pos >= 50:
        assert auc([(r.score, r.label) for r in held]) >= 0.55
        assert abs(sum(r.score for r in held) / len(held) - pos / len(held)) <= 0.03


def test_online_lookup_holds_the_run_dates_users(spark):
    root = folder("odd")
    published = jobs.online_user_features(spark, root)
    users = jobs.users_scope(spark, root).select("uuid", "profile_type").distinct()
    assert published.count() == published.select("uuid", "profile_type").distinct().count() == users.count()

"""A backfill of several days, on hand-written rows."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from travelfeat.operators import bookings as B
from travelfeat.operators import search as S
from travelfeat.plans import features as FV
from travelfeat.plans import jobs
from travelfeat.session import table_root
from travelfeat.sources.tables import SCHEMAS


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(field) for field in schema.names) for row in rows], schema)


def made_up_inputs(spark, days):
    """Users and searches made up for these tests; one search is in the window of the first day only."""
    def search(user, day, context, hits, booked=0):
        return dict(uuid=user, profile_type="PERSONAL", lob_name="DF", date_part=day, minimal_sc=context, hit_counts=hits,
                    min_visit_start_time=dt.datetime.combine(day, dt.time(9)), max_funnel_depth=2, total_bookings=booked,
                    total_funnel_counts={"listing": hits}, max_depth_sc=(("B", "IN"), 1, 0, 1775000000000, None, "ow"))

    oldest = days[0] - dt.timedelta(days=14)
    searches = [search("u1", oldest, "A::B", 9), search("u1", days[0], "A::C", 4), search("u1", days[0], "A::C", 4),
                search("u2", oldest + dt.timedelta(days=3), "A::B", 2, booked=1), search("u2", days[0], "B::A", 5)]
    users = [dict(uuid=user, profile_type="PERSONAL", lob="df", date_part=day, last_searched_lobs=["df"], home_location="A", app_age=age)
             for user in ("u1", "u2", "u3") for day in days for age in (1, 2, 2)]
    return FV.FeatureInputs(
        search=table(spark, "search_contexts", searches), profiles=table(spark, "user_profiles", users),
        city_countries=table(spark, "city_countries", []), city_tiers=table(spark, "city_tiers", []),
        sector_trends=table(spark, "sector_trends", []), booked_days=B.confirmed_by_day(table(spark, "bookings", [])),
        attributes=table(spark, "user_attributes", [dict(uuid="u1", profile_type="PERSONAL", date_part=days[0], user_age=30)]))


def test_backfill_scopes_searches_once_and_stores_what_each_day_gives_alone(spark, monkeypatch):
    days = [dt.date(2026, 2, 27), dt.date(2026, 2, 28)]
    inputs = made_up_inputs(spark, days)
    path = f"{table_root(spark)}/backfill-{uuid.uuid4().hex}"
    scope, calls = S.search_scope, []
    monkeypatch.setattr(S, "search_scope", lambda *args: calls.append(args) or scope(*args))
    jobs.USER_0_1.backfill(inputs, days[0], days[1], path)
    assert len(calls) == 1
    stored = FV.historical_features(spark, path, days[0])
    hits = {(r.date_part, r.uuid): r.hit_counts for r in stored.collect()}
    assert hits == {(days[0], "u1"): 9, (days[0], "u2"): 2, (days[0], "u3"): None,
                    (days[1], "u1"): 4, (days[1], "u2"): 7, (days[1], "u3"): None}
    for day in days:
        alone = jobs.USER_0_1.run(inputs, day)
        assert sorted(map(str, alone.collect())) == sorted(map(str, stored.where(F.col("date_part") == day).collect()))


def test_user_rows_of_the_view_are_moved_once(spark):
    day = dt.date(2026, 2, 28)
    plan = jobs.USER_0_1.run(made_up_inputs(spark, [day]), day)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("last_searched_lobs" in line.split("ENSURE_REQUIREMENTS")[0] for line in moved)


def test_missing_days_of_a_stored_view_share_their_searches(spark, monkeypatch):
    days = [dt.date(2026, 2, 26), dt.date(2026, 2, 27), dt.date(2026, 2, 28)]
    inputs = made_up_inputs(spark, days)
    path = f"{table_root(spark)}/history-{uuid.uuid4().hex}"
    jobs.USER_0_1.backfill(inputs, days[1], days[1], path)
    scope, calls = S.search_scope, []
    monkeypatch.setattr(S, "search_scope", lambda *args: calls.append(args) or scope(*args))
    jobs.USER_0_1.complete(spark, inputs, days[0], days[2], path)
    assert len(calls) == 1
    hits = {(r.date_part, r.uuid): r.hit_counts for r in FV.historical_features(spark, path, days[0]).collect()}
    assert hits == {(day, user): n for day, counts in zip(days, [(9, 2, None), (4, 7, None), (4, 7, None)])
                    for user, n in zip(("u1", "u2", "u3"), counts)}

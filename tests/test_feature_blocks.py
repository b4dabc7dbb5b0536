"""The daily view's blocks against the jobs they are made of, and a stored range against single days."""

import datetime as dt

import pytest

from tests.compare import norm
from travelfeat.plans import jobs

USER = ("uuid", "profile_type")


def by_user(df):
    rows = [r.asDict() for r in df.collect()]
    found = {tuple(r[k] for k in USER): r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("part", ["lob_entropy_mode", "search_activity_counts", "user_funnel_totals", "search_trip_features",
                                  "max_hit_trip"])
def test_search_block_holds_the_values_of_its_parts(spark, sf001, search_block, part):
    values = by_user(getattr(jobs, part)(spark, sf001))
    shared = [c for c in next(iter(values.values())) if c not in USER and c in next(iter(search_block.values()))]
    assert shared and set(values) <= set(search_block)
    for user, row in search_block.items():
        want = values.get(user, {})
        if part == "max_hit_trip":  # the block takes the number of trips from the trip statistics
            shared = [c for c in shared if c != "count_trips_active_search"]
        assert [norm(row[c]) for c in shared] == [norm(want.get(c)) for c in shared], user


@pytest.fixture(scope="module")
def search_block(spark, sf001):
    return by_user(jobs.user_search_features(spark, sf001))


def test_days_of_a_backfill_have_the_booking_features_of_single_days(spark, sf001):
    last = jobs.RUN
    stored = jobs.feature_backfill(spark, sf001, last - dt.timedelta(days=1), last)
    columns = ["count_bookings_last_3_months", "avg_atv_last_3_months", "last_booked_lobs", "user_last_booked_recency",
               "user_last_lob_booked_recency"]
    got = by_user(stored.where(stored.date_part == last).select(*USER, *columns))
    want = by_user(jobs.booking_features_0_1(spark, sf001).select(*USER, *columns))
    assert {k: norm(v) for k, v in got.items()} == {k: norm(v) for k, v in want.items()}
    assert any(r["count_bookings_last_3_months"] for r in got.values())

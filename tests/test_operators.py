"""Operator rules on small hand-written rows (all rows are made up for the tests)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from travelfeat.functions.dates import lead_bucket
from travelfeat.functions.lob import normalise_lob
from travelfeat.functions.stats import entropy_and_mode
from travelfeat.functions.text import int_from_text, round_half_up
from travelfeat.operators import bookings as B
from travelfeat.operators import search as S
from travelfeat.operators import users as U
from travelfeat.operators.analytics import search_to_booking_match
from travelfeat.operators.sessions import search_sessions
from travelfeat.sources.tables import BOOKINGS, SEARCH_CONTEXTS, USER_PROFILES

T0 = dt.datetime(2026, 2, 20, 10, 0, 0)


def search_row(uuid="u1", sc="A::B", lob="DF", day=dt.date(2026, 2, 20), t=T0, depth=1, hits=1,
               bookings=0, funnel=None, to_id="B", pax_adult=1, pax_child=0, from_date=1772323200000,
               to_date=None, journey="ow", profile="Personal"):
    depth_sc = ((to_id, "IN"), pax_adult, pax_child, from_date, to_date, journey)
    return (uuid, profile, lob, day, sc, t, depth, hits, bookings, funnel or {"listing": 1}, depth_sc)


def search_df(spark, rows):
    return spark.createDataFrame(rows, SEARCH_CONTEXTS)


def test_lead_bucket_edges(spark):
    leads = [(None, None), (5, 0), (-1, 5), (0, 1), (1, 1), (3, 1), (4, 1), (7, 1), (8, 1), (14, 1),
             (15, 1), (30, 1), (31, 1), (60, 1), (61, 1)]
    df = spark.createDataFrame([(a, b) for a, b in leads], "lead int, from_date long")
    got = [r[0] for r in df.select(lead_bucket(F.col("lead"), F.col("from_date"))).collect()]
    assert got == [6, -1, -1, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6]


def test_lob_normalise_rules(spark):
    rows = [("Cab Booking", None), ("DOM HLD", None), ("Intl Htl", None), ("Dom Flt", "IN"),
            ("ACME", None), ("Rail", None), ("Bus", None), ("hol", "AE"), ("HOL", None), ("hotels", "IN"),
            ("Hotels", "US"), ("flights", None), ("FLIGHTS", "XX"), (" df ", None), (None, "IN")]
    df = spark.createDataFrame(rows, "lob_name string, cc string")
    got = [r[0] for r in df.select(normalise_lob(F.col("lob_name"), F.col("cc"))).collect()]
    assert got == ["cabs", "dhld", "ih", "df", "acme", "rails", "bus", "ihld", "dhld", "dh", "ih", "df",
                   "if", " df ", None]


def test_funnel_counts_first_present_not_sum(spark):
    maps = [{"booking": 2, "acme_booking": 5, "collections": 3, "COLLECTIONS": 4},
            {"listing": None, "collections": 7, "seatmap": 1, "ancillary": 9, "payment": 2},
            {}, None]
    df = spark.createDataFrame([(m,) for m in maps], "m map<string,bigint>")
    cols = S.funnel_pageviews(F.col("m"))
    got = [tuple(r) for r in df.select(*cols.values()).collect()]
    assert got == [(3, 0, 0, 5), (7, 0, 3, 0), (0, 0, 0, 0), (0, 0, 0, 0)]


def test_context_split_rules(spark):
    rows = [search_row(sc="A::B"), search_row(sc="A::DF", to_id="C"), search_row(sc="A::DF", to_id=None),
            search_row(sc="A::A"), search_row(sc="A::B::C"), search_row(sc="A:: B"), search_row(sc="::B")]
    got = [(r.source, r.destination) for r in S.context_split(S.flight_rows(search_df(spark, rows))).collect()]
    assert sorted(got) == sorted([("A", "B"), ("A", "C"), ("A", "B"), ("A", " B"), ("", "B")])


def test_running_flags_with_ties(spark):
    t = [T0, T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=2), T0 + dt.timedelta(minutes=2)]
    rows = [search_row(t=t[0], bookings=0), search_row(t=t[1], bookings=1, pax_adult=2),
            search_row(t=t[2], bookings=0), search_row(t=t[3], bookings=0, pax_adult=2),
            search_row(t=None, bookings=0)]
    got = sorted((r.min_visit_start_time or dt.datetime.min, r.if_booked, r.if_booked_sector, r.if_booked_sc)
                 for r in S.booked_flags(S.flight_rows(search_df(spark, rows))).collect())
    assert got == [(dt.datetime.min, 0, 0, 0), (t[0], 0, 0, 0), (t[1], 1, 1, 1), (t[2], 0, 1, 0), (t[3], 0, 1, 0)]


def test_rollup_splits_before_and_after_booking(spark):
    rows = [search_row(t=T0, hits=2), search_row(t=T0 + dt.timedelta(hours=1), hits=3, bookings=1),
            search_row(t=T0 + dt.timedelta(hours=2), hits=5), search_row(t=T0, hits=7, pax_adult=None)]
    rollup = S.context_rollup(S.flight_rows(search_df(spark, rows)))
    got = sorted((r.pax_adult or 0, r.if_booked_sc, r.if_booked_sector, r.hit_counts) for r in rollup.collect())
    assert got == [(0, 0, 0, 7), (1, 0, 0, 2), (1, 0, 1, 5), (1, 1, 1, 3)]
    assert sum(r.hit_counts for r in rollup.collect()) == 17
    trips = S.open_trips(rollup)
    assert sorted((r.pax_adult or 0, r.hit_counts) for r in trips.collect()) == [(0, 7), (1, 7)]


def test_user_with_only_booked_contexts_has_no_trip(spark):
    rows = [search_row(uuid="u2", bookings=1)]
    flights = S.flight_rows(search_df(spark, rows))
    trips = S.open_trips(S.context_rollup(flights))
    assert trips.count() == 0
    feats = S.search_trip_features(flights, trips, spark.createDataFrame([], "city_code string, tier string"))
    row = feats.collect()[0]
    assert row.count_trips_active_search is None and row.entropy_dates_active_search is None


def test_max_hit_trip_tie_is_one_whole_trip(spark):
    rows = [search_row(sc="A::B", to_id="B", hits=5), search_row(sc="A::C", to_id="C", hits=5),
            search_row(sc="A::D", to_id="D", hits=1)]
    trips = S.open_trips(S.context_rollup(S.flight_rows(search_df(spark, rows))))
    best = S.max_hit_trip(trips).collect()
    assert len(best) == 1 and best[0].hit_counts_active_search == 5
    assert best[0].count_trips_active_search == 3
    assert best[0].destination_active_search in ("B", "C")


def test_entropy_and_mode(spark):
    rows = [("a", "x"), ("a", "y"), ("b", "z"), ("b", "z"), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r.k: (r.h, r.m) for r in entropy_and_mode(df, ["k"], F.col("v"), "h", "m").collect()}
    assert got["a"][1] == "x" and abs(got["a"][0] - 0.6931471805599453) < 1e-12
    assert got["b"] == (0.0, "z")
    assert "c" not in got


def test_int_from_text_and_rounding(spark):
    texts = [" 1", "2.0", "-3.7", "+4", "", "NA", "true", None, "1.", "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(int_from_text(F.col("t"))).collect()] == [1, 2, -3, 4, None, None, None,
                                                                               None, None, None]
    fr = spark.createDataFrame([(1, 8), (29, 200), (1, 3), (2, 3)], "a int, b int")
    assert [r[0] for r in fr.select(round_half_up(F.col("a"), F.col("b"))).collect()] == [0.13, 0.15, 0.33, 0.67]


def profile_row(uuid="u1", home="CT1", last_activity=None, last_src=None, searched=None, active=None,
                device=None, app_age=None, ap=None, avg_los=None, avg_distance=None, lobs=None,
                sessions=None, pairs=None, texts=(None,) * 5):
    return (uuid, "Personal", "df", dt.date(2026, 3, 1), lobs, home, last_activity, last_src, searched, active,
            device, app_age, *texts, ap, avg_los, avg_distance, None, None, None, None, None, sessions, pairs)


def test_recency_and_fills(spark):
    rows = [profile_row(searched=5, active=9, ap=-2.0, avg_los=-1.0, avg_distance=float("nan")),
            profile_row(active=9, ap=float("nan"), avg_los=3.5, texts=(" 2", "NA", "1.0", "", "true")),
            profile_row(device="ios", app_age=7)]
    df = spark.createDataFrame(rows, USER_PROFILES)
    got = [tuple(r) for r in U.user_recency_fills(df).collect()]
    assert got[0][2:] == (5, "desktop/pwa", -1, None, None, None, None, None, 0.0, 0.0, 0.0)
    assert got[1][2:] == (9, "desktop/pwa", -1, 2, None, 1, None, None, 0.0, 3.5, 0.0)
    assert got[2][2:5] == (1681, "ios", 7)


def test_onehot_null_rules(spark):
    rows = [profile_row(lobs=["df", None]), profile_row(lobs=["dh", None]), profile_row(lobs=[]),
            profile_row(lobs=None)]
    got = [(r.if_last_searched_df, r.if_last_searched_dh) for r in
           U.last_searched_onehot(spark.createDataFrame(rows, USER_PROFILES)).collect()]
    assert got == [(1, None), (None, 1), (0, 0), (None, None)]


def test_session_cities_and_home_weight(spark):
    rows = [profile_row(home="CT1", sessions=[["CT1", "CT2"], None, ["", None, "CT1"], ["CT3"]]),
            profile_row(home="CT9", sessions=[["CT1"]]), profile_row(home="CT1", sessions=[]),
            profile_row(home=None, sessions=[["CT1"]]), profile_row(home="CT1", sessions=None),
            profile_row(home="CT1", sessions=[["CT1"], ["CT2"], ["CT2"], ["CT2"], ["CT2"], ["CT2"], ["CT2"],
                                             ["CT2"]])]
    df = spark.createDataFrame(rows, USER_PROFILES)
    counts = [(r.city_counts, r.total_cities) for r in U.session_city_counts(df).collect()]
    assert counts[0] == ({"CT1": 2, "CT2": 1, "CT3": 1}, 4)
    assert counts[2] == ({}, 0) and counts[4] == (None, None)
    weights = [r.home_weight for r in U.home_city_weight(df).collect()]
    assert weights == [0.5, 0.0, None, None, None, 0.13]


def test_lob_booking_counts_later_pair_wins(spark):
    rows = [profile_row(pairs=[["df", "4"], ["dh", "2"], ["df", "7"]]), profile_row(pairs=[]),
            profile_row(pairs=None), profile_row(pairs=[None, [None, "1"], ["if", "x"]])]
    got = [r.booking_counts for r in U.lob_booking_count_map(spark.createDataFrame(rows, USER_PROFILES)).collect()]
    assert got == [{"df": 7, "dh": 2}, {}, None, {"if": None}]


def test_home_tier_rules(spark):
    rows = [profile_row(uuid="t1", home="CT1"), profile_row(uuid="t2", home="CT2"),
            profile_row(uuid="f", home="CT3"), profile_row(uuid="n", home="CT4"),
            profile_row(uuid="h", home=None), profile_row(uuid="o", home="CT5")]
    users = spark.createDataFrame(rows, USER_PROFILES)
    mapper = spark.createDataFrame([("CT1", "IN"), ("CT2", "IN"), ("CT3", "AE"), ("CT4", None), ("CT5", "IN")],
                                   "home_location string, country_code string")
    tiers = spark.createDataFrame([("CT1", "1"), ("CT2", "2")], "city_code string, tier string")
    got = {r.uuid: (r.home_town, r.home_tier) for r in U.home_location_tier(users, mapper, tiers).collect()}
    assert got == {"t1": ("CT1", "1"), "t2": ("IN-OTHERS", "2"), "f": ("INTL", "INTL"),
                   "n": ("IN-OTHERS", "3"), "h": ("IN-OTHERS", "3"), "o": ("IN-OTHERS", "3")}


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    by_user = {}
    for uuid, t, sc, hits in rows:
        by_user.setdefault(uuid, []).append((t, sc, hits))
    out = set()
    for uuid, items in by_user.items():
        items.sort(key=lambda x: x[0])
        current = [items[0]]
        for item in items[1:]:
            if item[0] - current[-1][0] >= gap:
                out.add(summary(uuid, current))
                current = [item]
            else:
                current.append(item)
        out.add(summary(uuid, current))
    return out


def summary(uuid, items):
    hits = [h for _, _, h in items if h is not None]
    return (uuid, items[0][0], items[-1][0], len(items), len({s for _, s, _ in items if s is not None}),
            sum(hits) if hits else None)


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        uuid = rng.choice(["hot", "hot", "hot", "a", "b"])
        t = dt.datetime(2026, 2, 20, 23, 0) + dt.timedelta(minutes=rng.choice([0, 10, 29, 30, 31, 45, 60, 89]) * rng.randint(0, 12))
        rows.append((uuid, t, rng.choice(["A::B", "A::C", None]), rng.choice([1, 2, None])))
    rows.append(("gap", T0, "X::Y", 1))
    rows.append(("gap", T0 + dt.timedelta(minutes=30), "X::Y", 1))
    rows.append(("gap", T0 + dt.timedelta(minutes=59, seconds=59), "X::Y", 1))
    df = spark.createDataFrame(
        [search_row(uuid=u, t=t, sc=s, hits=h) for u, t, s, h in rows], SEARCH_CONTEXTS)
    distinct = {(u, t, s, h) for u, t, s, h in rows}
    got = {tuple(r) for r in search_sessions(df).collect()}
    assert got == brute_sessions(sorted(distinct, key=lambda x: (x[0], x[1])))


def test_last_booking_as_of_excludes_same_day(spark):
    def booking(bid, day, hour, status="CONFIRMED"):
        return (bid, "u1", "Personal", "DF", dt.datetime.combine(day, dt.time(hour)), None, None, None, 10.0,
                "INR", status, 1)
    d = dt.date(2026, 3, 1)
    bks = spark.createDataFrame([booking(1, d - dt.timedelta(days=3), 9), booking(2, d - dt.timedelta(days=3), 9),
                                 booking(3, d, 1), booking(4, d - dt.timedelta(days=1), 5, "cancelled")], BOOKINGS)
    prof = spark.createDataFrame([profile_row(), profile_row(uuid="u2")], USER_PROFILES)
    got = {r.uuid: (r.last_booking_id, r.days_since, r.n_before) for r in B.last_booking_as_of(prof, bks).collect()}
    assert got == {"u1": (2, 3, 2), "u2": (None, None, 0)}


def test_parse_date_text_rules(spark):
    from travelfeat.functions.dates import parse_date_text, parse_number_date
    texts = ["1659312000000", "2022-08-01 10:00:00", "2022-08-01", "0", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_date_text(F.col("t"))).collect()] == [
        "2022-08-01", "2022-08-01", "2022-08-01", "1970-01-01", None, None]
    nums = spark.createDataFrame([(0,), (None,), (1659312000000,)], "n long")
    assert [r[0] for r in nums.select(parse_number_date(F.col("n"))).collect()] == [None, None, "2022-08-01"]


def test_booking_match_counts_distinct_searches_of_two_weeks(spark):
    """Whole rows tell repeats from other searches, but only a digest of them is carried along."""
    ends = (T0 - dt.timedelta(days=14), T0)
    near = [search_row(t=t, day=t.date()) for t in (*ends, ends[0] - dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=1))]
    rows = [*near, near[1], search_row(hits=2), search_row(sc="A::C"), search_row(uuid="u2")]
    booked = [(n, "u1", "Personal", "DF", T0, T0.date(), "A", to, 1.0, "INR", " confirmed", 1) for n, to in ((1, "B"), (1, "B"), (2, "D"))]
    found = search_to_booking_match(spark.createDataFrame(booked, BOOKINGS), search_df(spark, rows))
    assert sorted((r.booking_id, r.searched, r.n_searches, r.first_search) for r in found.collect()) == [(1, 1, 3, ends[0]), (2, 0, 0, None)]
    assert "sha2(" in found._jdf.queryExecution().optimizedPlan().toString()

"""Attributes, services, training rows and online tables: nothing newer than its row, nothing lost. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from travelfeat.operators.asof import join_as_of
from travelfeat.operators.attributes import ATTRIBUTES, last_known_attributes
from travelfeat.plans.service import FeatureService, ServedView, _rows_asked_for, features_at
from travelfeat.sources.online import publish_changes, read_published
from travelfeat.sources.sinks import write_partitions
from travelfeat.sources.tables import USER_ATTRIBUTES


def day(n):
    return dt.date(2026, 2, n)


def attribute_rows(spark, rows):
    given = spark.createDataFrame(rows, "uuid string, date_part date, user_age int, price_bucket string, last_recency int")
    return given.select(*[(F.lit("P") if f.name == "profile_type" else F.col(f.name) if f.name in given.columns else F.lit(None))
                          .cast(f.dataType).alias(f.name) for f in USER_ATTRIBUTES])


def test_each_attribute_has_its_last_known_value(spark):
    rows = [("u", day(1), 30, "Premium", 4), ("u", day(1), 30, "Premium", 4), ("u", day(3), None, "budget", None),
            ("u", day(4), 250, None, None), ("u", day(9), 31, "standard", 0), ("old", dt.date(2025, 12, 1), 40, "budget", 1),
            ("late", day(9), 50, "budget", 1)]
    got = {r.uuid: r for r in last_known_attributes(attribute_rows(spark, rows), day(6)).collect()}
    assert set(got) == {"u"}
    assert (got["u"].user_age, got["u"].price_bucket, got["u"].last_recency) == (30, "budget", 9)
    assert got["u"].attribute_ages == {"user_age": 5, "price_bucket": 3, "last_recency": 5}
    assert set(ATTRIBUTES) <= set(got["u"].asDict())


def test_as_of_join_matches_a_search_through_all_earlier_rows(spark):
    values = [(k, day(d), None if d % 5 == 0 else 10 * d) for k in ("a", "b") for d in range(1, 20) if (d + len(k)) % 3]
    rows = [(k, day(d) if d else None, n) for k in ("a", "b", "c", None) for d in (0, 1, 4, 5, 9, 20, 28) for n in (1, 2)]
    got = join_as_of(spark.createDataFrame(rows, "k string, date_part date, n int"),
                     spark.createDataFrame(values, "k string, date_part date, v int"), ["k"], ["v"], max_age_days=3, age="old")
    expected = []
    for k, d, n in rows:
        known = [(s, v) for key, s, v in values if d and key == k and s <= d and (d - s).days <= 3]
        since, value = max(known, key=lambda r: r[0]) if known else (None, None)
        expected.append((k, d, n, value, since and (d - since).days))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def views(spark):
    first = spark.createDataFrame([("u", day(5), 1, "x"), ("v", day(5), 2, "y")], "uuid string, date_part date, score int, own string")
    second = spark.createDataFrame([("u", day(4), 7, 8), ("u", day(6), 9, 9), ("v", day(1), 5, 5)],
                                   "uuid string, date_part date, score int, other int")
    return [ServedView("first", first, keys=["uuid"]), ServedView("second", second, keys=["uuid"], max_age_days=2)]


def test_a_service_keeps_all_columns_and_looks_back_only(spark, tmp_path):
    service = FeatureService("both", views(spark))
    got = {r.uuid: r.asDict() for r in service.to_frame().collect()}
    assert got["u"] == {"uuid": "u", "date_part": day(5), "score": 1, "own": "x", "second__score": 7, "other": 8}
    assert got["v"] == {"uuid": "v", "date_part": day(5), "score": 2, "own": "y", "second__score": None, "other": None}
    with pytest.raises(ValueError, match="not served online"):
        service.publish(f"{tmp_path}/online")
    assert FeatureService("both", views(spark), online=True).publish(f"{tmp_path}/online") == {"added": 2, "changed": 0, "removed": 0}


def test_training_rows_read_needed_days_and_nothing_newer(spark, tmp_path):
    path = f"{tmp_path}/features"
    for n in (1, 5, 6, 20):
        write_partitions(spark.createDataFrame([("u", day(n), n)], "uuid string, date_part date, f int"), path, "date_part")
    asked = spark.createDataFrame([("u", dt.datetime(2026, 2, n, 12)) for n in (5, 7, 19)] + [("w", dt.datetime(2026, 2, 6))],
                                  "uuid string, event_time timestamp")
    found = features_at(spark, path, asked, ["uuid"], max_age_days=2)
    assert sorted((r.uuid, r.event_time.day, r.f, r.feature_age) for r in found.collect()) == [
        ("u", 5, 5, 0), ("u", 7, 6, 1), ("u", 19, None, None), ("w", 6, None, None)]
    assert not any("date_part=2026-02-01" in f or "date_part=2026-02-20" in f for f in found.inputFiles())


def test_only_changed_keys_are_published_again(spark, tmp_path):
    path, kind = f"{tmp_path}/online", "k string, a int, m map<string,int>"
    states = [[("a", 1, {"x": 1, "y": 2}), ("b", 2, None)], [("a", 1, {"y": 2, "x": 1}), ("b", 3, None), ("c", 4, {})],
              [("c", 4, {})], [("c", 4, {}), ("a", 1, None)]]
    counts = []
    for state in states:
        counts.append(tuple(publish_changes(spark.createDataFrame(state, kind), path, ["k"]).values()))
        assert sorted(map(tuple, read_published(spark, path, ["k"]).collect())) == sorted(state)
    assert counts == [(2, 0, 0), (1, 1, 0), (0, 0, 2), (1, 0, 0)]
    for n in range(16):
        publish_changes(spark.createDataFrame([("c", n, {})], kind), path, ["k"])
    assert list(map(tuple, read_published(spark, path, ["k"]).collect())) == [("c", 15, {})]


def test_stored_rows_of_users_who_are_not_asked_for_leave_first(spark):
    stored = spark.range(1000).selectExpr("cast(id as string) uuid", "'P' profile_type", "id feature")
    asked = spark.createDataFrame([("7", "P"), ("7", "P"), ("5000", "P"), (None, "P")], "uuid string, profile_type string")
    assert [r.feature for r in _rows_asked_for(stored, asked, ["uuid", "profile_type"]).collect()] == [7]

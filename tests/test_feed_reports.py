"""Weekly shifts, weekly trends and dated tables, against plain counts over all rows. The rows are made up."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tests.compare import times_moved
from tests.test_streams import FIRST, searches
from travelfeat.operators.feed_summaries import feed_shift, sudden_shifts, update_summaries
from travelfeat.operators.trends import extend_trends, sector_trend_build
from travelfeat.plans import jobs
from travelfeat.sources.tables import read_dated, read_table, stored_days


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def feed(days, seed=1):
    draw = random.Random(seed)
    return [(f"u{draw.randrange(40)}", draw.choice(["df", "DF", "bus", None]), draw.choice([None, *range(30)]), day(n),
             dt.datetime(2026, 1, 1) + dt.timedelta(days=n, seconds=k)) for n in days for k in range(60)]


def figures(rows):
    hits = sorted(r[2] for r in rows if r[2] is not None)
    return (len(rows), len({r[0] for r in rows}), *(hits[math.ceil(q * len(hits)) - 1] if hits else None for q in (0.5, 0.9)))


def test_a_day_is_compared_with_the_seven_days_before(spark, tmp_path):
    rows = feed([0, 1, 2, 5, 9, 10, 18])
    search = searches(spark, [*rows, rows[0], rows[0]])
    update_summaries(spark, search.where(F.col("date_part") < day(10)), f"{tmp_path}/summaries")
    got = {(r.date_part, r.lob): tuple(r[2:]) for r in feed_shift(update_summaries(spark, search, f"{tmp_path}/summaries")).collect()}
    lob = lambda r: r[1] and r[1].lower()
    expected = {}
    for key in {(r[3], lob(r)) for r in rows}:
        own = [r for r in rows if lob(r) == key[1]]
        expected[key] = (*figures([r for r in own if r[3] == key[0]]), *figures([r for r in own if 1 <= (key[0] - r[3]).days <= 7]))
    assert got == expected


def test_stored_days_are_not_read_again(spark, tmp_path):
    path = f"{tmp_path}/summaries"
    update_summaries(spark, searches(spark, feed(range(8))), path)
    # The first days now have as many rows as before, but other users: their summaries stay.
    other = searches(spark, feed([8]) * 3 + [("x", "df", 1, *r[3:]) for r in feed(range(8))])
    shift = feed_shift(update_summaries(spark, other, path))
    assert shift.where((F.col("date_part") == day(7)) & (F.col("users") == 1)).count() == 0
    assert shift.where(F.col("date_part") == day(8)).count() == 3
    assert sudden_shifts(shift.withColumn("n_rows", F.lit(1_000))).count() > 0


def test_trends_extended_day_by_day_equal_a_full_build(spark, tmp_path):
    rows = searches(spark, feed(range(9))).withColumn("minimal_sc", F.concat(F.expr("hit_counts % 3"), F.lit("::X")))
    for n in range(9):
        extended = extend_trends(spark, rows.where(F.col("date_part") <= day(n)), day(n), f"{tmp_path}/trends")
    plain = lambda df: sorted((r.last_location, r.lob, r.date_part, sorted(r.sector_to_lob_probs.items())) for r in df.collect())
    assert plain(extended) == plain(sector_trend_build(rows))


def test_days_stored_as_text_are_read_and_pruned(spark, tmp_path):
    path = f"{tmp_path}/dated"
    (spark.range(5).selectExpr("id", "date_format(date_add(date'2026-01-01', int(id)), 'yyyyMMdd') day")
     .write.partitionBy("day").parquet(path))
    assert read_dated(spark, path, "day", "yyyyMMdd").agg(F.max("day")).first()[0] == day(4)
    found = stored_days(spark, path, day(1), day(2), "day", "yyyyMMdd")
    assert sorted(map(tuple, found.collect())) == [(1, day(1)), (2, day(2))]
    assert "PartitionFilters: [isnotnull(day" in found._jdf.queryExecution().executedPlan().toString()


def test_daily_sketches_merge_into_distinct_users_of_all_days(spark, sf001):
    merged = jobs.distinct_searchers_sketches(spark, sf001).agg(F.hll_sketch_estimate(F.hll_union_agg("uuid_sketch"))).first()[0]
    true = read_table(spark, sf001, "search_contexts").agg(F.count_distinct("uuid")).first()[0]
    assert abs(merged - true) <= 0.03 * true


def test_trends_move_searches_three_times(spark):
    """By user and day, by user, and by location, lob and day; no search is copied to other days."""
    feed = searches(spark, FIRST).withColumns({"minimal_sc": F.concat("uuid", F.lit("::B")), "profile_type": F.col("lob_name")})
    assert times_moved(sector_trend_build(feed)) == 3

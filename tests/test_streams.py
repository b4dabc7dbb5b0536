"""Streams over folders of part files: late rows, fractions of a second, and a stop between two writes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import times_moved
from travelfeat.sources.tables import SCHEMAS
from travelfeat.operators.bookings import STATE_COLUMNS
from travelfeat.operators.sessions import search_sessions
from travelfeat.streaming import jobs, sessions


def searches(spark, rows):
    """Search rows that are made up for the tests: user, lob, hits, day of arrival, time of visit."""
    given = spark.createDataFrame(rows, "uuid string, lob_name string, hit_counts long, date_part date, min_visit_start_time timestamp")
    return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in SCHEMAS["search_contexts"]])


DAY = dt.date(2026, 2, 1)
TIME = dt.datetime(2026, 2, 1, 10, 0, tzinfo=dt.timezone.utc)
FIRST = [("u", "df", 1, DAY, TIME), ("u", "df", 1, DAY, TIME), ("u", "df", 1, DAY, TIME + dt.timedelta(microseconds=5)),
         ("v", "DF", 2, DAY, TIME + dt.timedelta(minutes=59))]
LATE = [("w", "df", 4, DAY + dt.timedelta(days=10), TIME), ("u", "df", 1, DAY, TIME + dt.timedelta(minutes=29, seconds=59.2))]


def test_late_rows_count_in_their_window(spark, tmp_path):
    path, out = f"{tmp_path}/searches", f"{tmp_path}/out"
    for rows in (FIRST, LATE):
        searches(spark, rows).repartition(2).write.mode("append").parquet(path)
        found = jobs.hourly_search_windows(spark, path, out, checkpoint=f"{tmp_path}/checkpoint").collect()
    assert [(r.lob, r.n_rows, r.n_users, r.hits) for r in found] == [("df", 5, 3, 9)]
    found = sessions.search_session_windows(spark, path, f"{tmp_path}/sessions", checkpoint=f"{tmp_path}/other").collect()
    assert sorted((r.uuid, r.n_rows) for r in found) == [("u", 3), ("v", 1), ("w", 1)]


@pytest.mark.parametrize("stream", [jobs.search_stream_rollup, jobs.hourly_search_windows, sessions.search_session_windows])
def test_a_stop_between_rows_and_result_loses_nothing(spark, tmp_path, monkeypatch, stream):
    path, out, write = f"{tmp_path}/searches", f"{tmp_path}/out", jobs.write_partitions
    searches(spark, FIRST).write.parquet(path)

    def stopped(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "write_partitions", stopped)
    monkeypatch.setattr(sessions, "write_partitions", stopped)
    with pytest.raises(Exception, match="stopped"):
        stream(spark, path, out, checkpoint=f"{tmp_path}/checkpoint")
    monkeypatch.setattr(jobs, "write_partitions", write)
    monkeypatch.setattr(sessions, "write_partitions", write)
    again = stream(spark, path, out, checkpoint=f"{tmp_path}/checkpoint")
    assert again.agg(F.sum("n_rows")).first()[0] == 3


def test_sessions_close_once_and_late_visits_correct_them(spark, tmp_path):
    """Visits every 20 minutes over two midnights, a gap that a late visit fills, and a later day that closes them."""
    path, out = f"{tmp_path}/searches", f"{tmp_path}/out"

    def visit(user, minutes, arrives=0):
        time = TIME + dt.timedelta(minutes=minutes)
        return (user, "df", 1, time.date() + dt.timedelta(days=arrives), time)

    batches = [[visit("long", 20 * k) for k in range(130) if k != 60] + [visit("short", 5), visit("short", 90)],
               [visit("other", 60 * 24 * 9)], [visit("long", 20 * 60, arrives=10), visit("short", 850)]]
    closed = []
    for rows in batches:
        searches(spark, rows).write.mode("append").parquet(path)
        got = sessions.search_session_windows(spark, path, out, checkpoint=f"{tmp_path}/checkpoint")
        expected = search_sessions(spark.read.parquet(path))
        assert sorted(map(tuple, got.drop("closed").collect())) == sorted(map(tuple, expected.collect()))
        closed.append({r.uuid: r.closed for r in got.collect()})
    assert closed[0] == {"long": False, "short": False} and closed[1] == {"long": True, "short": True, "other": False}
    assert closed[2] == closed[1]


def bookings(spark, rows):
    """Bookings that are made up for the tests: id, user, lob, time of booking."""
    given = spark.createDataFrame(rows, "booking_id long, uuid string, lob_name string, booked_at timestamp")
    given = given.withColumns({"status": F.lit("CONFIRMED"), "amount": F.lit(10.0)})
    return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in SCHEMAS["bookings"]])


BOOKED = [(1, "u", "df", TIME), (1, "u", "df", TIME), (2, "u", "dh", TIME + dt.timedelta(days=1)), (3, "v", "df", None)]
MORE = [(1, "u", "df", TIME), (3, "v", "df", None), (4, "v", "bus", TIME)]


def test_bookings_are_kept_once_after_a_first_write_without_files(spark, tmp_path):
    path, out = f"{tmp_path}/bookings", tmp_path / "out"
    (out / "_temporary" / "0").mkdir(parents=True)
    for rows in (BOOKED, MORE):
        bookings(spark, rows).write.mode("append").parquet(path)
        found = jobs.booking_stream_dedupe(spark, path, str(out), checkpoint=f"{tmp_path}/checkpoint")
    assert sorted(r.booking_id for r in found.collect()) == [1, 2, 3, 4]


def test_a_stop_after_the_booking_state_is_written_counts_no_booking_twice(spark, tmp_path, monkeypatch):
    path, write = f"{tmp_path}/bookings", jobs.write_partitions

    def state(out):
        return sorted(map(str, jobs.user_booking_state_upsert(spark, path, f"{tmp_path}/{out}", f"{tmp_path}/{out}-checkpoint",
                                                              buckets=4).select(*STATE_COLUMNS).collect()))

    def stopped(*args):
        write(*args)
        raise RuntimeError("stopped")

    for rows in (BOOKED, MORE):
        bookings(spark, rows).write.mode("append").parquet(path)
        monkeypatch.setattr(jobs, "write_partitions", stopped)
        with pytest.raises(Exception, match="stopped"):
            state("stopped")
        monkeypatch.setattr(jobs, "write_partitions", write)
        assert state("stopped") == state("whole")


def test_sessions_of_a_day_move_its_rows_once(spark):
    rows = searches(spark, FIRST).withColumn("visit_day", F.to_date("min_visit_start_time"))
    found = sessions.sessions_within_days(rows)
    assert times_moved(found) == 1
    assert sorted((r.uuid, r.n_rows, r.hits) for r in found.collect()) == [("u", 3, 3), ("v", 1, 2)]

"""Replacing partitions: empty days, a stop during the write, and whole tables."""

import datetime as dt

import pytest

from travelfeat.sources.sinks import read_partitions, write_partitions

FIRST, SECOND = dt.date(2026, 2, 1), dt.date(2026, 2, 2)


def rows(spark, *values):
    return spark.createDataFrame(list(values), "day date, n int")


def stored(spark, path, column="day"):
    return sorted(map(tuple, read_partitions(spark, path, column).collect()), key=lambda row: row[1])


def test_only_named_and_filled_days_are_replaced(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_partitions(rows(spark, (FIRST, 1), (SECOND, 2), (None, 3)), path, "day")
    write_partitions(rows(spark, (SECOND, 4)), path, "day")
    assert stored(spark, path) == [(FIRST, 1), (None, 3), (SECOND, 4)]
    write_partitions(rows(spark), path, "day", [SECOND])
    assert stored(spark, path) == [(FIRST, 1), (None, 3)]
    write_partitions(rows(spark), path, "day", [FIRST, None])
    assert stored(spark, path) == []


def test_a_stop_during_the_write_leaves_the_old_day(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    write_partitions(rows(spark, (FIRST, 1)), path, "day")

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(type(spark.range(0)), "coalesce", stopped)
        with pytest.raises(RuntimeError):
            write_partitions(rows(spark, (FIRST, 2)), path, "day")
    assert stored(spark, path) == [(FIRST, 1)]
    write_partitions(rows(spark, (FIRST, 3)), path, "day")
    assert stored(spark, path) == [(FIRST, 3)]


def test_a_table_is_replaced_while_it_is_read(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_partitions(rows(spark, (FIRST, 1)), path)
    before = read_partitions(spark, path)
    write_partitions(rows(spark, (SECOND, 2)), path)
    assert [r.n for r in before.collect()] == [1]
    assert stored(spark, path, None) == [(SECOND, 2)]

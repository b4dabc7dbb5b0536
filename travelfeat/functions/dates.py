"""Date helpers: epoch-millis travel dates and lead-time buckets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def epoch_millis_to_date(millis: Column) -> Column:
    """UTC calendar date of an epoch-millis instant; 0 and null mean unknown."""
    return F.when(millis.isNull() | (millis == 0), F.lit(None).cast("date")).otherwise(
        F.to_date(F.timestamp_millis(millis)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the (UTC) session zone."""
    return F.to_date(ts)


def lead_bucket(lead_days: Column, from_date: Column) -> Column:
    """Lead-time bucket of a trip start.

    from_date 0 -> -1; lead < 0 -> -1; 0 -> 0; 1-3 -> 1; 4-7 -> 2; 8-14 -> 3;
    15-30 -> 4; 31-60 -> 5; above 60 or unknown -> 6.
    """
    return (F.when(from_date == 0, F.lit(-1))
            .when(lead_days < 0, F.lit(-1))
            .when(lead_days == 0, F.lit(0))
            .when(lead_days <= 3, F.lit(1))
            .when(lead_days <= 7, F.lit(2))
            .when(lead_days <= 14, F.lit(3))
            .when(lead_days <= 30, F.lit(4))
            .when(lead_days <= 60, F.lit(5))
            .otherwise(F.lit(6)))


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def parse_date_text(value: Column) -> Column:
    """Date text 'yyyy-MM-dd' from a loosely typed date value.

    Null, '' and numeric 0 give null; an all-digit string is epoch millis
    (so the string '0' is 1970-01-01); other text is cut at the first space
    ('2022-08-01 10:00:00' -> '2022-08-01'); a number is epoch millis.
    """
    text = value.cast("string")
    millis_text = F.date_format(F.timestamp_millis(text.try_cast("bigint")), "yyyy-MM-dd")
    return (F.when(value.isNull() | (text == ""), F.lit(None).cast("string"))
            .when(text.rlike("^[0-9]+$"), millis_text)
            .otherwise(F.split(text, " ").getItem(0)))


def parse_number_date(value: Column) -> Column:
    """Numeric variant of ``parse_date_text``: 0 and null give null, else epoch millis."""
    return F.when(value.isNull() | (value == 0), F.lit(None).cast("string")).otherwise(
        F.date_format(F.timestamp_millis(value.cast("bigint")), "yyyy-MM-dd"))

"""The last known user attributes at a run date.

The attribute feed misses some user days, and values may be null on others, so
each attribute is looked up on its own: the newest valid value on or before
the run date, with its age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelfeat.functions.dates import as_date, date_lit
from travelfeat.operators.search import RUN_DATE

USER = ["uuid", "profile_type"]
ATTRIBUTES = [
    "if_uninstalled", "is_email_verified", "user_age", "intent_count", "intent_score", "intent_if_coupons", "product_viewed",
    "price_bucket", "avg_session_counts", "avg_solo_tag", "avg_couple_tag", "avg_gst_tag", "has_android", "has_ios",
    "has_desktop", "has_pwa", "last_recency", "funnel_depth", "listing_pageviews", "details_pageviews", "review_pageviews",
    "pre_booking_pageviews", "booking_pageviews", "count_booking_counts",
]
OLDEST, YOUNGEST = 110, 5
# Older attributes say little about a user's present intent, and the limit keeps the read to a few partitions.
MAX_AGE_DAYS = 30


def valid_attribute(name: str) -> Column:
    """The attribute's value in one form, or null if it can't be true."""
    value = F.col(name)
    if name == "user_age":
        return F.when(value.between(YOUNGEST, OLDEST), value)
    if name == "price_bucket":
        return F.lower(F.trim(value))
    if name in ("intent_score", "avg_session_counts", "avg_solo_tag", "avg_couple_tag", "avg_gst_tag"):
        return F.when(~F.isnan(value), value)
    return value


def last_known_attributes(attributes: DataFrame, run_date=RUN_DATE, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Per (uuid, profile_type): each attribute's last known value on or before the run date, and
    ``attribute_ages``, its age in days by name.

    ``last_recency`` counts days up to its own snapshot, so its age is added.
    Later snapshots change nothing. An attribute without a valid value within
    ``max_age_days`` is null and has no age. Rows are moved to their user
    first, and so sorted once, not before and after.
    """
    run = date_lit(as_date(run_date))
    recent = attributes.where((F.col("date_part") <= run) & (F.col("date_part") >= F.date_sub(run, max_age_days)))
    valid = recent.select(*USER, "date_part", *[valid_attribute(name).alias(name) for name in ATTRIBUTES])
    found = valid.repartition(*USER).groupBy(*USER).agg(*[
        F.max(F.when(F.col(name).isNotNull(), F.struct("date_part", F.col(name).alias("value")))).alias(name)
        for name in ATTRIBUTES])
    ages = {name: F.datediff(run, F.col(name).getField("date_part")) for name in ATTRIBUTES}
    values = {name: F.col(name).getField("value") for name in ATTRIBUTES}
    values["last_recency"] = values["last_recency"] + ages["last_recency"]
    pairs = F.array(*[F.struct(F.lit(name), age) for name, age in ages.items()])
    return found.select(*USER, *[value.alias(name) for name, value in values.items()],
                        F.map_from_entries(F.filter(pairs, lambda pair: pair["col2"].isNotNull())).alias("attribute_ages"))

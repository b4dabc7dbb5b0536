"""Declared schemas of the input tables and a checked reader.

Readers take the folder that holds one ``<name>.parquet`` per table. The file
schema is compared with the declared one before the scan is planned, so a
missing or retyped column fails fast instead of turning into silent nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

DEPTH_SC = T.StructType([
    T.StructField("to_loc", T.StructType([
        T.StructField("id", S), T.StructField("country_code", S)])),
    T.StructField("pax_adult", I),
    T.StructField("pax_child", I),
    T.StructField("from_date", L),
    T.StructField("to_date", L),
    T.StructField("journey_type", S),
])

SEARCH_CONTEXTS = T.StructType([
    T.StructField("uuid", S), T.StructField("profile_type", S),
    T.StructField("lob_name", S), T.StructField("date_part", T.DateType()),
    T.StructField("minimal_sc", S), T.StructField("min_visit_start_time", T.TimestampType()),
    T.StructField("max_funnel_depth", I), T.StructField("hit_counts", L),
    T.StructField("total_bookings", L),
    T.StructField("total_funnel_counts", T.MapType(S, L)),
    T.StructField("max_depth_sc", DEPTH_SC),
])

USER_PROFILES = T.StructType([
    T.StructField("uuid", S), T.StructField("profile_type", S), T.StructField("lob", S),
    T.StructField("date_part", T.DateType()),
    T.StructField("last_searched_lobs", T.ArrayType(S)),
    T.StructField("home_location", S), T.StructField("last_activity_city_id", S),
    T.StructField("last_src_city", S),
    T.StructField("last_searched_recency", I), T.StructField("last_active_recency", I),
    T.StructField("flavour_device", S), T.StructField("app_age", I),
    T.StructField("common_pax_adult", S), T.StructField("common_pax_child", S),
    T.StructField("common_pax_infant", S), T.StructField("user_type", S),
    T.StructField("notification_enabled", S),
    T.StructField("ap", D), T.StructField("avg_los", D), T.StructField("avg_distance", D),
    T.StructField("affluence_level", S), T.StructField("loyalty_tier", S),
    T.StructField("is_mobile_verified", I), T.StructField("session_counts", I),
    T.StructField("time_spent", D),
    T.StructField("recent_session_cities", T.ArrayType(T.ArrayType(S))),
    T.StructField("lob_booking_counts", T.ArrayType(T.ArrayType(S))),
])

USER_ATTRIBUTES = T.StructType([
    T.StructField("uuid", S), T.StructField("profile_type", S), T.StructField("date_part", T.DateType()),
    *[T.StructField(name, I) for name in ("if_uninstalled", "is_email_verified", "intent_if_coupons", "user_age", "intent_count")],
    T.StructField("intent_score", D), T.StructField("product_viewed", I), T.StructField("price_bucket", S),
    *[T.StructField(name, D) for name in ("avg_session_counts", "avg_solo_tag", "avg_couple_tag", "avg_gst_tag")],
    *[T.StructField(name, I) for name in ("has_android", "has_ios", "has_desktop", "has_pwa", "last_recency", "funnel_depth")],
    *[T.StructField(f"{name}_pageviews", L) for name in ("listing", "details", "review", "pre_booking", "booking")],
    T.StructField("count_booking_counts", I),
])

BOOKINGS = T.StructType([
    T.StructField("booking_id", L), T.StructField("uuid", S), T.StructField("profile_type", S),
    T.StructField("lob_name", S), T.StructField("booked_at", T.TimestampType()),
    T.StructField("travel_date", T.DateType()),
    T.StructField("source_city", S), T.StructField("destination_city", S),
    T.StructField("amount", D), T.StructField("currency", S), T.StructField("status", S),
    T.StructField("pax_count", I),
])

CITY_COUNTRY_CODE_COL = "city___locus_city_code___NA___P1D___v1"
CITY_COUNTRY_COUNTRY_COL = "city___country_code___NA___P1D___v1"

CITY_COUNTRIES = T.StructType([
    T.StructField(CITY_COUNTRY_CODE_COL, S), T.StructField(CITY_COUNTRY_COUNTRY_COL, S)])

CITY_TIERS = T.StructType([T.StructField("city_code", S), T.StructField("tier", S)])

SECTOR_TRENDS = T.StructType([
    T.StructField("last_location", S), T.StructField("lob", S),
    T.StructField("date_part", T.DateType()),
    T.StructField("sector_to_lob_probs", T.MapType(S, D)),
])

SCHEMAS = {
    "search_contexts": SEARCH_CONTEXTS,
    "user_profiles": USER_PROFILES,
    "user_attributes": USER_ATTRIBUTES,
    "bookings": BOOKINGS,
    "city_countries": CITY_COUNTRIES,
    "city_tiers": CITY_TIERS,
    "sector_trends": SECTOR_TRENDS,
}


class SchemaMismatch(ValueError):
    """The stored files lack a declared column or carry it with another type."""


def _strip_nullability(dt: T.DataType) -> str:
    return dt.simpleString()


def check_schema(actual: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise when a declared column is missing or has a different type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(found[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    The footer-only schema read is cheap; the data scan keeps the declared
    schema so column pruning and filter pushdown reach the Parquet reader.
    """
    path = table_path(root, name)
    declared = SCHEMAS[name]
    if check:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_path(spark: SparkSession, path: str, name: str, check: bool = True) -> DataFrame:
    """Read a table stored at an explicit path with the declared schema of ``name``."""
    declared = SCHEMAS[name]
    if check:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_dated(spark: SparkSession, path: str, column: str = "date_part", pattern: str | None = None) -> DataFrame:
    """Any table with a column of days, declared or not; ``column`` comes back as a date.

    ``pattern`` is the form of days that are stored as text or numbers, such as
    ``yyyyMMdd``. A filter on such a column of folders still skips the other
    folders, if it goes through ``stored_days``.
    """
    df = spark.read.parquet(path)
    return df if pattern is None else df.withColumn(column, F.to_date(F.col(column).cast("string"), pattern))


def stored_days(spark: SparkSession, path: str, first, last, column: str, pattern: str) -> DataFrame:
    """Rows of the days from ``first`` to ``last`` of a table whose days are stored in the form ``pattern``.

    The limits are put in the stored form, and so reach the list of folders.
    The form must sort as the days do, as ``yyyyMMdd`` does.
    """
    df = spark.read.parquet(path)
    low, high = (F.date_format(F.lit(day), pattern).cast(df.schema[column].dataType) for day in (first, last))
    return df.where(F.col(column).between(low, high)).withColumn(column, F.to_date(F.col(column).cast("string"), pattern))


def latest_snapshot(df: DataFrame, time_col: str = "date_part") -> DataFrame:
    """Rows of the newest snapshot of a dated table.

    The newest date is read first, from that column alone, so that the scan of the rows
    skips all other partitions and row groups. A table without dates gives no rows.
    """
    newest = df.agg(F.max(time_col)).first()[0]
    return df.where(F.col(time_col) == F.lit(newest))

"""Data-quality reports over the raw feeds: key checks, feed health, funnel-key
spellings, missing-value rates, profile changes, skew and drift."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from travelfeat.functions.rows import count_rows_per_distinct, distinct_rows

PROFILE_KEY = ["uuid", "profile_type", "lob", "date_part"]


def entity_key_check(profiles: DataFrame) -> DataFrame:
    """Profile keys with more than one row: rows and distinct versions per key."""
    copies = count_rows_per_distinct(profiles, "__c")
    out = copies.groupBy(*PROFILE_KEY).agg(F.sum("__c").cast("bigint").alias("n_rows"),
                                           F.count(F.lit(1)).alias("n_versions"))
    return out.where(F.col("n_rows") > 1)


def source_sanity_checks(search: DataFrame) -> DataFrame:
    """Per search day: volume, repeats, missing and late values, users and the heaviest user."""
    copies = count_rows_per_distinct(search, "__c")
    c = F.col("__c")
    late = F.to_date("min_visit_start_time") < F.col("date_part")
    per_day = copies.groupBy("date_part").agg(
        F.sum(c).alias("n_rows"),
        (F.sum(c) - F.count(F.lit(1))).alias("n_repeats"),
        F.coalesce(F.sum(F.when(F.col("min_visit_start_time").isNull(), c)), F.lit(0)).alias("n_null_visit"),
        F.coalesce(F.sum(F.when(late, c)), F.lit(0)).alias("n_late"),
        F.coalesce(F.sum(F.when(F.col("lob_name").isNull(), c)), F.lit(0)).alias("n_null_lob"),
        F.coalesce(F.sum(F.when(F.col("minimal_sc").isNull(), c)), F.lit(0)).alias("n_null_context"))
    users = (search.groupBy("date_part", "uuid").agg(F.count(F.lit(1)).alias("__n"))
             .groupBy("date_part").agg(F.count(F.lit(1)).alias("n_users"),
                                       F.max("__n").alias("max_user_rows")))
    out = per_day.join(users, "date_part")
    return out.select("date_part", *[F.col(n).cast("bigint").alias(n) for n in
                                     ["n_rows", "n_repeats", "n_null_visit", "n_late", "n_null_lob",
                                      "n_null_context", "n_users", "max_user_rows"]])


def funnel_key_census(search: DataFrame) -> DataFrame:
    """Per lob and funnel-map key spelling: rows holding it, summed value, and
    per-lob counts of rows holding both booking or both listing spellings."""
    rows = distinct_rows(search).select(F.lower("lob_name").alias("lob"), "total_funnel_counts")
    m = F.col("total_funnel_counts")

    def has(k):
        return F.coalesce(F.array_contains(F.map_keys(m), k), F.lit(False))
    both_booking = has("booking") & has("acme_booking")
    both_listing = has("listing") & (has("collections") | has("COLLECTIONS"))
    per_lob = rows.groupBy("lob").agg(
        F.count(F.when(both_booking, F.lit(1))).alias("n_both_booking"),
        F.count(F.when(both_listing, F.lit(1))).alias("n_both_listing"))
    keys = (rows.select("lob", F.explode(m).alias("funnel_key", "v"))
            .groupBy("lob", "funnel_key").agg(F.count(F.lit(1)).alias("n_rows"),
                                              F.sum("v").alias("total")))
    joined = keys.join(per_lob, keys["lob"].eqNullSafe(per_lob["lob"]), "left")
    return joined.select(keys["lob"], "funnel_key", "n_rows", "total", "n_both_booking",
                         "n_both_listing")


def _missing(field: T.StructField):
    c = F.col(field.name)
    dt = field.dataType
    if isinstance(dt, T.StringType):
        return c.isNull() | (F.trim(c) == "") | (c == "NA")
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(dt, T.ArrayType):
        return c.isNull() | (F.size(c) == 0)
    return c.isNull()


def profile_null_rates(profiles: DataFrame) -> DataFrame:
    """Per snapshot day and profile column: rows, missing rows and the missing share.

    One aggregation per day computes every column's count; the wide row is
    then unpivoted, so the table is scanned once.
    """
    rows = distinct_rows(profiles)
    fields = [f for f in rows.schema.fields if f.name != "date_part"]
    wide = rows.groupBy("date_part").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(_missing(f), F.lit(1))).alias(f"m__{f.name}") for f in fields])
    long = wide.unpivot(["date_part", "n_rows"], [f"m__{f.name}" for f in fields],
                        "__col", "n_missing")
    return long.select("date_part", F.regexp_replace("__col", "^m__", "").alias("column_name"),
                       "n_rows", F.col("n_missing").cast("bigint").alias("n_missing"),
                       (F.col("n_missing") / F.col("n_rows")).alias("missing_rate"))


def profile_changes(profiles: DataFrame,
                    columns=("home_location", "flavour_device", "loyalty_tier")) -> DataFrame:
    """Keys whose home city, device or loyalty tier differ from the table's previous snapshot day.

    Keys with two versions on one day are left out. The previous day comes
    from the table's distinct snapshot days (a calendar-sized frame).
    """
    key = ["uuid", "profile_type", "lob"]
    versions = distinct_rows(profiles)
    conflicted = (versions.groupBy(*key, "date_part").count().where(F.col("count") > 1)
                  .select(*key).distinct())
    rows = versions.select(*key, "date_part", *columns)
    clean = rows.join(conflicted, key, "left_anti")
    days = profiles.select("date_part").distinct()
    prev_day = days.select("date_part", F.lag("date_part").over(Window.orderBy("date_part")).alias("__prev"))
    current = clean.join(F.broadcast(prev_day), "date_part").where(F.col("__prev").isNotNull())
    before = clean.select(*key, F.col("date_part").alias("__prev"),
                          *[F.col(c).alias(f"__old_{c}") for c in columns])
    paired = current.join(before, [*key, "__prev"])
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"__old_{c}")), F.lit(c)) for c in sorted(columns)]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return (paired.select(*key, "date_part", changed.alias("changed"))
            .where(F.size("changed") > 0))


def hot_user_skew_report(search: DataFrame, top: int = 20) -> DataFrame:
    """The accounts with most search rows, their share of the feed and active days.

    The ranking is a distributed top-k (``orderBy`` + ``limit``); the feed
    total is one scalar aggregate.
    """
    per_user = search.groupBy("uuid").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.count_distinct("date_part").alias("n_days"))
    total = search.select(F.count(F.lit(1))).first()[0]
    top_users = per_user.orderBy(F.col("n_rows").desc(), F.col("uuid").asc()).limit(top)
    ranked = top_users.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("uuid").asc())))
    return ranked.select(F.col("rank").cast("int"), "uuid", "n_rows",
                         (F.col("n_rows") / F.lit(total)).alias("share"), "n_days")


PSI_COLUMNS = ["app_age", "last_active_recency", "last_searched_recency", "session_counts"]


def _psi_bin(c):
    return (F.when(c.isNull(), F.lit("null")).when(c < 0, F.lit("neg"))
            .when(c < 1, F.lit("0-1")).when(c < 7, F.lit("1-7")).when(c < 30, F.lit("7-30"))
            .when(c < 90, F.lit("30-90")).when(c < 365, F.lit("90-365")).otherwise(F.lit("365+")))


def feature_drift_psi(profiles: DataFrame, base_date=_dt.date(2026, 2, 26),
                      compare_date=_dt.date(2026, 3, 1), columns=PSI_COLUMNS) -> DataFrame:
    """Population stability index of binned profile columns between two snapshot days."""
    from travelfeat.functions.dates import as_date, date_lit
    base, comp = as_date(base_date), as_date(compare_date)
    rows = distinct_rows(profiles.where(F.col("date_part").isin(date_lit(base), date_lit(comp))))
    stacked = rows.select("date_part", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _psi_bin(F.col(c)).alias("bin")) for c in columns
    ])).alias("__b")).select("date_part", "__b.column_name", "__b.bin")
    counts = stacked.groupBy("column_name", "bin").agg(
        F.count(F.when(F.col("date_part") == date_lit(base), F.lit(1))).alias("__nb"),
        F.count(F.when(F.col("date_part") == date_lit(comp), F.lit(1))).alias("__nc"))
    totals = rows.agg(F.count(F.when(F.col("date_part") == date_lit(base), F.lit(1))).alias("__tb"),
                      F.count(F.when(F.col("date_part") == date_lit(comp), F.lit(1))).alias("__tc")).first()
    tb, tc = totals["__tb"], totals["__tc"]

    def share(n, t):
        s = n / F.lit(t) if t else F.lit(0.0)
        return F.when(s == 0, F.lit(0.0001)).otherwise(s)
    b, c = share(F.col("__nb"), tb), share(F.col("__nc"), tc)
    return counts.groupBy("column_name").agg(F.sum((c - b) * F.log(c / b)).alias("psi"))

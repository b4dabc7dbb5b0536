"""Profile-side operators: cohort scoping, home location tiers, one-hot
lob flags, default fills and the per-row map features.

Per-row features use higher-order array functions, so they stay inside the
scan stage with no shuffle; joins are against small dimension tables, which
adaptive execution broadcasts once their size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelfeat.functions.dates import as_date, date_lit
from travelfeat.functions.lob import LOB_CODES
from travelfeat.functions.rows import distinct_rows
from travelfeat.functions.text import int_from_text, round_half_up
from travelfeat.operators.search import RUN_DATE
from travelfeat.sources.tables import CITY_COUNTRY_CODE_COL, CITY_COUNTRY_COUNTRY_COL

USER = ["uuid", "profile_type"]
ENTITY = ["uuid", "profile_type", "lob", "date_part"]
RECENCY_DEFAULT = 1681
TEXT_INT_COLUMNS = ["common_pax_adult", "common_pax_child", "common_pax_infant",
                    "user_type", "notification_enabled"]


def snapshot_rows(profiles: DataFrame, run_date=RUN_DATE, lob: str = "df") -> DataFrame:
    """Full profile rows of the run date for one lob (exact match), repeats included."""
    return profiles.where((F.col("date_part") == date_lit(as_date(run_date))) & (F.col("lob") == lob))


def users_scope_rows(profiles: DataFrame, run_date=RUN_DATE, lob: str = "df") -> DataFrame:
    """``snapshot_rows``, repeats once."""
    return distinct_rows(snapshot_rows(profiles, run_date, lob))


def users_scope(profiles: DataFrame, run_date=RUN_DATE) -> DataFrame:
    return users_scope_rows(profiles, run_date).select(
        "uuid", "profile_type", "lob", "date_part", "app_age", "home_location")


def city_country_mapper(city_countries: DataFrame) -> DataFrame:
    """Distinct (city, country) pairs renamed for joining on home_location.

    Distinctness is on the pair, so a city with two countries keeps both; see
    ``city_country_conflicts`` for the list of such cities.
    """
    return city_countries.select(
        F.col(CITY_COUNTRY_CODE_COL).alias("home_location"),
        F.col(CITY_COUNTRY_COUNTRY_COL).alias("country_code")).distinct()


def city_country_conflicts(city_countries: DataFrame) -> DataFrame:
    """Cities mapped to two or more distinct non-null countries, with their row count."""
    city = F.col(CITY_COUNTRY_CODE_COL)
    country = F.col(CITY_COUNTRY_COUNTRY_COL)
    out = city_countries.groupBy(city.alias("city_code")).agg(
        F.array_sort(F.collect_set(country)).alias("countries"),
        F.count(F.lit(1)).alias("n_rows"))
    return out.where(F.size("countries") >= 2).select("city_code", "countries", "n_rows")


def home_location_tier(users: DataFrame, mapper: DataFrame, tiers: DataFrame) -> DataFrame:
    """Join users to the country mapper (pairs, so a two-country city fans out)
    and classify the home city: named tier-1 city / 'INTL' / 'IN-OTHERS' as
    home_town, '1' / '2' / 'INTL' / '3' as home_tier."""
    tier_dim = (tiers.select(F.col("city_code").alias("home_location"), F.col("tier").alias("__tier"))
                .dropDuplicates(["home_location"]))
    joined = (users.join(mapper, "home_location", "left")
              .join(tier_dim, "home_location", "left"))
    foreign = F.col("country_code").isNotNull() & (F.col("country_code") != "IN")
    home_town = (F.when(F.col("__tier") == "1", F.col("home_location"))
                 .when(foreign, F.lit("INTL")).otherwise(F.lit("IN-OTHERS")))
    home_tier = (F.when(F.col("__tier").isin("1", "2"), F.col("__tier"))
                 .when(foreign, F.lit("INTL")).otherwise(F.lit("3")))
    return joined.withColumns({"home_town": home_town, "home_tier": home_tier}).drop("__tier")


def last_searched_onehot_columns() -> dict:
    """``if_last_searched_<code>``: 1 / 0 / null by ``array_contains`` semantics."""
    return {f"if_last_searched_{code}":
            F.array_contains(F.col("last_searched_lobs"), code).cast("bigint") for code in LOB_CODES}


def last_searched_onehot(users: DataFrame) -> DataFrame:
    cols = last_searched_onehot_columns()
    return users.select(*USER, *[c.alias(n) for n, c in cols.items()])


def recency_fill_columns() -> dict:
    """Model-ready profile columns with fixed defaults.

    recency: last search, else last activity, else 1681 days. Device defaults
    to 'desktop/pwa', app age to -1. Numeric text becomes int. ap below 0
    becomes 0, avg_los below 0 becomes null; then null or NaN travel habits
    become 0.
    """
    def zero_fill(c):
        return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)

    ap = F.when(F.col("ap") < 0, F.lit(0.0)).otherwise(F.col("ap"))
    avg_los = F.when(F.col("avg_los") < 0, F.lit(None).cast("double")).otherwise(F.col("avg_los"))
    out = {
        "recency": F.coalesce("last_searched_recency", "last_active_recency",
                              F.lit(RECENCY_DEFAULT)).cast("int"),
        "flavour_device": F.coalesce("flavour_device", F.lit("desktop/pwa")),
        "app_age": F.coalesce("app_age", F.lit(-1)).cast("int"),
    }
    out.update({c: int_from_text(F.col(c)) for c in TEXT_INT_COLUMNS})
    out.update({"ap": zero_fill(ap), "avg_los": zero_fill(avg_los),
                "avg_distance": zero_fill(F.col("avg_distance"))})
    return out


def user_recency_fills(users: DataFrame) -> DataFrame:
    cols = recency_fill_columns()
    return users.select(*USER, *[c.alias(n) for n, c in cols.items()])


def session_city_count_columns() -> dict:
    """City -> occurrences over all recent sessions, and their total.

    Null inner lists and null or '' cities are skipped; a null outer list
    gives a null map. Computed per row with array functions, no shuffle.
    """
    outer = F.col("recent_session_cities")
    inner = F.filter(outer, lambda s: s.isNotNull())
    cities = F.filter(F.flatten(inner), lambda c: c.isNotNull() & (c != ""))
    keys = F.array_distinct(cities)
    counts = F.transform(keys, lambda k: F.size(F.filter(cities, lambda c: c == k)))
    city_counts = F.when(outer.isNull(), F.lit(None)).otherwise(F.map_from_arrays(keys, counts))
    total = F.when(outer.isNull(), F.lit(None).cast("int")).otherwise(F.size(cities))
    return {"city_counts": city_counts.cast("map<string,int>"), "total_cities": total}


def session_city_counts(users: DataFrame) -> DataFrame:
    cols = session_city_count_columns()
    return users.select(*USER, *[c.alias(n) for n, c in cols.items()])


def home_weight_column(city_counts, total_cities, home_location):
    """Share of session-city visits on the home city, rounded half up to 2 places."""
    count = F.try_element_at(city_counts, home_location)
    undefined = (home_location.isNull() | city_counts.isNull() | total_cities.isNull()
                 | (total_cities == 0))
    return (F.when(undefined, F.lit(None).cast("double"))
            .when(count.isNull(), F.lit(0.0))
            .otherwise(round_half_up(count, total_cities, 2)))


def home_city_weight(users: DataFrame) -> DataFrame:
    cols = session_city_count_columns()
    with_counts = users.select(*USER, "home_location", *[c.alias(n) for n, c in cols.items()])
    return with_counts.select(
        *USER, "home_location",
        home_weight_column(F.col("city_counts"), F.col("total_cities"),
                           F.col("home_location")).alias("home_weight"))


def lob_booking_count_column():
    """Pairs [lob, count-text] -> map lob -> int count; the later pair of a lob wins.

    Pairs with a null or missing lob are skipped (maps cannot hold null keys).
    """
    return F.expr("""
        CASE WHEN lob_booking_counts IS NULL THEN NULL ELSE
        map_from_entries(
          transform(
            filter(lob_booking_counts, (p, i) ->
                   p IS NOT NULL AND get(p, 0) IS NOT NULL
                   AND NOT exists(slice(lob_booking_counts, i + 2, size(lob_booking_counts)),
                                  q -> q IS NOT NULL AND get(q, 0) <=> get(p, 0))),
            p -> struct(get(p, 0) AS key, try_cast(get(p, 1) AS INT) AS value)))
        END""").cast("map<string,int>")


def lob_booking_count_map(users: DataFrame) -> DataFrame:
    return users.select(*USER, lob_booking_count_column().alias("booking_counts"))


def last_location_column():
    return F.coalesce("home_location", "last_activity_city_id", "last_src_city")


def user_trend_probs(users: DataFrame, trends: DataFrame, prior: DataFrame,
                     run_date=None) -> DataFrame:
    """Next-lob probability map of the user's most relevant location.

    The location is home, else last activity city, else last source city.
    The trend row for (location, lob, day) is taken when present with a
    non-null map, otherwise the lob prior of that day. When every user row is
    of one day, the trend read is pruned to that day before the join. The
    prior is derived data, so no broadcast hint is given: adaptive execution
    broadcasts it once its measured size is below the threshold.
    """
    keys = ["last_location", "lob", "date_part"]
    t = trends
    p = prior
    if run_date is not None:
        day = date_lit(as_date(run_date))
        t = t.where(F.col("date_part") == day)
        p = p.where(F.col("date_part") == day)
    t = t.dropDuplicates(keys).select(*keys, F.col("sector_to_lob_probs").alias("__trend"))
    p = p.select("lob", "date_part", F.col("prior").alias("__prior"))
    located = users.withColumn("last_location", last_location_column())
    joined = (located.join(t, keys, "left")
              .join(p, ["lob", "date_part"], "left"))
    return joined.withColumn("sector_to_lob_probs", F.coalesce("__trend", "__prior")).drop(
        "__trend", "__prior")

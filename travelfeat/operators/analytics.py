"""Reporting jobs over the whole search feed: demand, conversion, lead times,
top sectors, activity counts, drop-offs, sketches and search-to-booking matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travelfeat.functions.dates import epoch_millis_to_date, lead_bucket, utc_date
from travelfeat.functions.lob import normalise_lob
from travelfeat.functions.rows import distinct_rows, row_digest
from travelfeat.functions.stats import nearest_rank_quantiles
from travelfeat.functions.text import status_norm
from travelfeat.functions.dates import date_lit
from travelfeat.operators.search import RUN_DATE, split_sector, window_bounds
from travelfeat.session import materialize

USER = ["uuid", "profile_type"]


def first_two_pieces(minimal_sc):
    parts = F.split(minimal_sc, "::")
    return F.get(parts, 0), F.get(parts, 1)


def lob_normalise(search: DataFrame) -> DataFrame:
    country = F.col("max_depth_sc.to_loc.country_code")
    return search.select("uuid", "lob_name", country.alias("country_code"),
                         normalise_lob(F.col("lob_name"), country).alias("lob"))


def parse_travel_date(search: DataFrame) -> DataFrame:
    from_date = F.col("max_depth_sc.from_date")
    return search.select("uuid", "date_part", from_date.alias("from_date"),
                         epoch_millis_to_date(from_date).alias("travel_start"))


def distinct_searchers_sketches(search: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per day and lob: a mergeable HLL sketch of the searching uuids.

    Sketches of days or lobs can be unioned later (``hll_union_agg``) for
    weekly or all-lob dashboards without touching the feed again.
    """
    return (search.groupBy("date_part", F.lower("lob_name").alias("lob"))
            .agg(F.hll_sketch_agg("uuid", lg_config_k).alias("uuid_sketch")))


def distinct_searchers_approx(search: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per day and lob: estimated distinct searching users.

    The sketch keeps exact coupons while a group is small and switches to
    2^k registers (relative error about 1.04 / 2^(k/2), 0.8% at k = 14) for
    large groups, so small groups are not distorted by register collisions.
    """
    sketches = distinct_searchers_sketches(search, lg_config_k)
    return sketches.select("date_part", "lob",
                           F.hll_sketch_estimate("uuid_sketch").alias("approx_users"))


def hit_count_quantiles_approx(search: DataFrame) -> DataFrame:
    """Per lob: exact row count and p50 / p90 / p99 of hits per distinct row.

    Values are exact nearest ranks, taken from counts per distinct number of hits.
    """
    rows = (distinct_rows(search).where(F.col("hit_counts").isNotNull())
            .select(F.lower("lob_name").alias("lob"), "hit_counts"))
    out = nearest_rank_quantiles(rows, ["lob"], "hit_counts", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.select("lob", "n_rows", *[F.col(n).cast("bigint").alias(n) for n in ["p50", "p90", "p99"]])


def heavy_hitter_sectors(search: DataFrame, share: float = 0.01) -> DataFrame:
    """Sectors holding at least ``share`` of all hits, with their hit totals.

    The feed is read once; its total is that of the sector sums. Totals are exact.
    """
    rows = search.where(F.col("hit_counts").isNotNull() & F.col("minimal_sc").contains("::"))
    source, destination = first_two_pieces(F.col("minimal_sc"))
    sectors = materialize(rows.groupBy(source.alias("source"), destination.alias("destination")).agg(
        F.sum("hit_counts").alias("approx_hits")), "sector-hits")
    total = sectors.agg(F.sum("approx_hits")).first()[0] or 0
    return sectors.where(F.col("approx_hits") >= F.lit(share * total))


def top_sectors_by_lob(search: DataFrame, run_date=None, start_date=None, top: int = 10,
                       buckets: int = 64) -> DataFrame:
    """Per lob, the ``top`` sectors by hits over the window (ties by source, destination).

    Top-k runs in two rounds: first per (lob, hash bucket of the sector),
    then per lob over at most top x buckets survivors, so a lob with
    millions of sectors is never ranked in a single task.
    """
    start, run = window_bounds(run_date or RUN_DATE, start_date)
    rows = distinct_rows(search.where((F.col("date_part") >= date_lit(start))
                                      & (F.col("date_part") < date_lit(run))))
    source, destination = first_two_pieces(F.col("minimal_sc"))
    rows = rows.where(F.col("lob_name").isNotNull() & F.col("minimal_sc").contains("::"))
    sectors = rows.groupBy(F.lower("lob_name").alias("lob"), source.alias("source"),
                           destination.alias("destination")).agg(
        F.coalesce(F.sum("hit_counts"), F.lit(0)).cast("bigint").alias("hits"),
        F.count_distinct("uuid").alias("users"))
    order = [F.col("hits").desc(), F.col("source").asc(), F.col("destination").asc()]
    bucket = F.pmod(F.xxhash64("source", "destination"), F.lit(buckets))
    first = (sectors.withColumn("__b", bucket)
             .withColumn("__r", F.row_number().over(Window.partitionBy("lob", "__b").orderBy(*order)))
             .where(F.col("__r") <= top))
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("lob").orderBy(*order)))
    return final.where(F.col("rank") <= top).select(
        "lob", F.col("rank").cast("int"), "source", "destination", "hits", "users")


def search_lead_histogram(search: DataFrame) -> DataFrame:
    rows = distinct_rows(search)
    from_date = F.col("max_depth_sc.from_date")
    lead = F.datediff(epoch_millis_to_date(from_date), F.col("date_part"))
    return (rows.groupBy(F.lower("lob_name").alias("lob"), lead_bucket(lead, from_date).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def funnel_conversion_by_lob_day(search: DataFrame) -> DataFrame:
    rows = distinct_rows(search)
    out = rows.groupBy("date_part", F.lower("lob_name").alias("lob")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("max_funnel_depth") >= 4, F.lit(1))).alias("n_payment"),
        F.count(F.when(F.col("total_bookings") > 0, F.lit(1))).alias("n_booked"))
    return out.withColumn("conversion", F.col("n_booked") / F.col("n_rows"))


def sector_demand_daily(search: DataFrame, lob: str = "df") -> DataFrame:
    """Per day and flight sector: searchers, rows, hits, booking-depth visits, bookings."""
    rows = distinct_rows(search.where(F.lower("lob_name") == lob))
    source, destination = split_sector(F.col("minimal_sc"), F.col("max_depth_sc"))
    rows = (rows.select("*", source.alias("source"), destination.alias("destination"))
            .where(F.col("source").isNotNull() & F.col("destination").isNotNull()
                   & (F.col("source") != F.col("destination"))))
    per_user = rows.groupBy("date_part", "source", "destination", *USER).agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("hit_counts").alias("__hits"),
        F.count(F.when(F.col("max_funnel_depth") == 5, F.lit(1))).alias("__deep"),
        F.sum("total_bookings").alias("__bk"))
    return per_user.groupBy("date_part", "source", "destination").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("__rows").cast("bigint").alias("n_rows"),
        F.sum("__hits").cast("bigint").alias("hits"),
        F.sum("__deep").cast("bigint").alias("n_booking_depth"),
        F.coalesce(F.sum("__bk"), F.lit(0)).cast("bigint").alias("bookings"))


def search_activity_counts(scoped: DataFrame) -> DataFrame:
    """Per user over scoped rows: active days, contexts per day, hits, last visit.

    Three partial aggregations on shrinking keys replace three distinct counts.
    """
    per_ctx = scoped.groupBy(*USER, "date_part", "minimal_sc").agg(
        F.sum("hit_counts").alias("__h"), F.max("min_visit_start_time").alias("__t"))
    per_day = per_ctx.groupBy(*USER, "date_part").agg(
        F.count(F.lit(1)).alias("__sc"), F.sum("__h").alias("__h"), F.max("__t").alias("__t"))
    out = per_day.groupBy(*USER).agg(
        F.count(F.lit(1)).alias("day_counts"), F.sum("__sc").alias("__pairs"),
        F.sum("__h").cast("bigint").alias("hit_counts"), F.max("__t").alias("last_visit_time"))
    return out.select(*USER, "day_counts", (F.col("__pairs") / F.col("day_counts")).alias("avg_sc_counts"),
                      "hit_counts", "last_visit_time")


def drop_off_users(rollup: DataFrame) -> DataFrame:
    """Sectors a user took to payment depth in the window without ever booking them."""
    out = rollup.groupBy(*USER, "source", "destination").agg(
        F.max("max_funnel_depth").alias("max_depth"),
        F.max("if_booked_sector").alias("__booked"),
        F.sum("hit_counts").alias("hits"),
        F.min("first_visit").alias("first_visit"))
    return (out.where((F.col("max_depth") >= 4) & (F.col("__booked") == 0))
            .select(*USER, "source", "destination", "max_depth", "hits", "first_visit"))


def search_to_booking_match(bookings: DataFrame, search: DataFrame, days: int = 14) -> DataFrame:
    """Per confirmed booking: matching searches of the same user and sector in
    the ``days`` before booking.

    Bookings and searches meet on user, sector and a span of ``days`` days, of
    which a booking can match two. A search is carried along as a digest of its
    whole row, which tells repeated rows from others.
    """
    def span(time):
        return F.floor(F.unix_date(utc_date(time)) / days)

    b = (bookings.dropDuplicates(["booking_id"])
         .where((status_norm(F.col("status")) == "CONFIRMED")
                & F.col("source_city").isNotNull() & F.col("destination_city").isNotNull())
         .select("booking_id", "uuid", F.col("source_city").alias("source"),
                 F.col("destination_city").alias("destination"), "booked_at"))
    source, destination = first_two_pieces(F.col("minimal_sc"))
    lo = F.col("booked_at") - F.make_interval(days=F.lit(days))
    meeting = ["uuid", "source", "destination", "__span"]
    b_spans = b.withColumn("__span", F.explode(F.sequence(span(lo), span(F.col("booked_at")))))
    searches = row_digest(search.where(F.col("min_visit_start_time").isNotNull() & destination.isNotNull())).select(
        "uuid", source.alias("source"), destination.alias("destination"), span(F.col("min_visit_start_time")).alias("__span"),
        "min_visit_start_time", F.unhex("row_digest").alias("row_digest"))
    # Searches that no booking can match leave before they are compared.
    s = (searches.join(b_spans.select(*meeting), meeting, "left_semi").distinct()
         .groupBy(*meeting, "min_visit_start_time").agg(F.count(F.lit(1)).alias("__n")))
    matched = (b_spans.join(s, meeting)
               .where((F.col("min_visit_start_time") >= lo)
                      & (F.col("min_visit_start_time") <= F.col("booked_at"))))
    per_booking = matched.groupBy("booking_id").agg(
        F.sum("__n").cast("bigint").alias("n_searches"),
        F.min("min_visit_start_time").alias("first_search"))
    out = b.join(per_booking, "booking_id", "left")
    n = F.coalesce("n_searches", F.lit(0)).cast("bigint")
    return out.select("booking_id", "uuid", F.when(n > 0, F.lit(1)).otherwise(F.lit(0)).alias("searched"),
                      n.alias("n_searches"), "first_search")

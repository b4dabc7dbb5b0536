"""Streaming roll-ups and merges over the search feed and the booking export."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from travelfeat.functions.dates import utc_date
from travelfeat.functions.rows import gather_days, row_digest
from travelfeat.operators import bookings as B
from travelfeat.session import checkpoint_root, ensure_utc
from travelfeat.sources.sinks import current_partitions, path_exists, read_partitions, write_partitions
from travelfeat.sources.tables import SCHEMAS

# Files that one micro-batch reads; the rest follow in the next ones.
FILES_PER_BATCH = 1_000
STATE_BUCKETS = 256
# Rows of one day that a task compares and writes to a file.
ROWS_PER_FILE = 200_000


def read_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the table at ``path``, a Parquet file or a folder in which part files arrive."""
    ensure_utc(spark)
    path = path.rstrip("/")
    pattern = f"{path[:-1]}[{path[-1]}]"  # Spark takes a single file only if it is given as a pattern
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(pattern))


def run_merge_stream(stream: DataFrame, name: str, merge: Callable[[DataFrame, int], None],
                     checkpoint: str | None = None, available_now: bool = True):
    """Run ``merge(batch, batch_id)`` per micro-batch with a checkpoint under the
    session's shared checkpoint folder; with ``available_now`` it processes what
    is there and stops."""
    spark = stream.sparkSession
    location = checkpoint or f"{checkpoint_root(spark)}/streams/{name}"
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.queryName(name).start()
    if available_now:
        query.awaitTermination()
    return query


def _among(column: str, values: list) -> Column:
    """Whether a column has one of the values, null included."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def store_new_rows(spark: SparkSession, batch: DataFrame, store: str, part: str, value: Column,
                   columns: list[str]) -> DataFrame:
    """Add the batch's rows that the row store lacks, and return all stored rows of the parts it touches.

    Whole rows are compared, by a digest; beside it, only ``columns`` are kept. The store is partitioned by column ``part``, which holds ``value``; only the
    batch's parts are read. They are those of all its rows, new or not: a
    batch that runs again after a stop may have stored its rows without
    writing its result.
    """
    rows = row_digest(batch).withColumn(part, value).select(*dict.fromkeys([*columns, "row_digest", part]))
    sizes = {r[0]: r[1] for r in rows.groupBy(part).count().collect()}
    parts = list(sizes)
    if path_exists(spark, store):
        # With a schema, a folder that a stopped first write left without files reads as empty.
        stored = spark.read.schema(rows.schema).parquet(store).where(_among(part, parts)).select("row_digest")
        rows = rows.join(stored, "row_digest", "left_anti")
    dealt = gather_days(rows, part, max(sizes.values(), default=0) // ROWS_PER_FILE + 1, ["row_digest"])
    dealt.distinct().drop("__part").write.mode("append").partitionBy(part).parquet(store)
    return spark.read.schema(rows.schema).parquet(store).where(_among(part, parts))


def _daily_rollup(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("date_part", F.lower("lob_name").alias("lob"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("uuid").alias("n_users"),
                 F.sum("hit_counts").alias("hits"), F.sum("total_bookings").alias("bookings")))


def search_stream_rollup(spark: SparkSession, path: str, out: str, checkpoint: str | None = None) -> DataFrame:
    """Daily funnel totals per lob over the search stream, late rows included.

    Each micro-batch adds its new distinct rows to a row store and recomputes
    the days it touched from the store, replacing those day partitions of the
    result; totals therefore always equal the batch aggregation.
    """
    store, result = f"{out}/rows", f"{out}/result"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = store_new_rows(spark, batch, store, "date_part", F.col("date_part"),
                              ["lob_name", "uuid", "hit_counts", "total_bookings"])
        write_partitions(_daily_rollup(rows), result, "date_part")

    run_merge_stream(read_stream(spark, path, "search_contexts"), "search_stream_rollup", merge, checkpoint)
    return read_partitions(spark, result, "date_part").select("date_part", "lob", "n_rows", "n_users", "hits", "bookings")


def _hourly(rows: DataFrame) -> DataFrame:
    start = F.date_trunc("hour", F.col("min_visit_start_time"))
    return (rows.where(F.col("min_visit_start_time").isNotNull())
            .groupBy(start.alias("window_start"), F.lower("lob_name").alias("lob"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("uuid").alias("n_users"),
                 F.sum("hit_counts").alias("hits"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "lob", "n_rows", "n_users", "hits", F.to_date("window_start").alias("window_day")))


def hourly_search_windows(spark: SparkSession, path: str, out: str, checkpoint: str | None = None) -> DataFrame:
    """Rows, users and hits per lob in one-hour windows of visit time.

    The row store keeps every distinct row, so a window can be recounted
    whenever a row for it arrives, however late. The store is partitioned by
    the day of the visit; a batch recounts the days that it touches and
    replaces them in the result.
    """
    store, result = f"{out}/rows", f"{out}/result"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("min_visit_start_time").isNotNull())
        rows = store_new_rows(spark, batch, store, "visit_day", F.to_date("min_visit_start_time"),
                              ["min_visit_start_time", "lob_name", "uuid", "hit_counts"])
        write_partitions(_hourly(rows), result, "window_day")

    run_merge_stream(read_stream(spark, path, "search_contexts"), "hourly_search_windows", merge, checkpoint)
    return read_partitions(spark, result, "window_day").select("window_start", "window_end", "lob", "n_rows", "n_users", "hits")


BOOKING_COLUMNS = ["booking_id", "uuid", "lob_name", "booked_at", "amount", "status"]


def booking_stream_dedupe(spark: SparkSession, path: str, out: str, checkpoint: str | None = None) -> DataFrame:
    """Append each booking once to a clean table partitioned by booking day.

    A redelivered booking is identical, so it falls on the same day; the
    anti-join reads only the batch's days of the stored table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.dropDuplicates(["booking_id"]).select(*BOOKING_COLUMNS)
                .withColumn("booking_day", utc_date(F.col("booked_at"))))
        if path_exists(spark, out):
            days = [r[0] for r in rows.select("booking_day").distinct().collect()]
            stored = spark.read.schema(rows.schema).parquet(out).where(_among("booking_day", days)).select("booking_id")
            rows = rows.join(stored, "booking_id", "left_anti")
        rows.write.mode("append").partitionBy("booking_day").parquet(out)

    run_merge_stream(read_stream(spark, path, "bookings"), "booking_stream_dedupe", merge, checkpoint)
    return spark.read.parquet(out).select(*BOOKING_COLUMNS)


def user_booking_state_upsert(spark: SparkSession, path: str, out: str, checkpoint: str | None = None, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Keep one booking-state row per uuid, merged per batch of arriving bookings.

    State rows live in uuid-hash buckets; a batch rewrites only its buckets.
    Each state row records the last batch applied to it, so a replayed batch
    skips users it already merged, and the seen-booking table (appended after
    the state) makes a redelivered booking change nothing.
    """
    state, seen = f"{out}/state", f"{out}/seen"
    bucket = F.pmod(F.xxhash64("uuid"), F.lit(buckets))

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = B.unique_bookings(batch).withColumn("uuid_bucket", bucket)
        if path_exists(spark, seen):
            buckets_now = [r[0] for r in fresh.select("uuid_bucket").distinct().collect()]
            known = spark.read.schema(fresh.select("booking_id", "uuid_bucket").schema).parquet(seen).where(_among("uuid_bucket", buckets_now)).select("booking_id")
            fresh = fresh.join(known, "booking_id", "left_anti")
        fresh = fresh.checkpoint()
        touched = [r[0] for r in fresh.select("uuid_bucket").distinct().collect()]
        if not touched:
            return
        if current_partitions(spark, state):
            current = read_partitions(spark, state, "uuid_bucket").where(F.col("uuid_bucket").isin(touched))
        else:
            current = None
        update = B.booking_state_parts(fresh)
        if current is None:
            merged = update.select(*B.STATE_COLUMNS).withColumn("applied_batch", F.lit(batch_id))
        else:
            already = current.where(F.col("applied_batch") == batch_id).select("uuid")
            update = update.join(already, "uuid", "left_anti")
            merged = (B.merge_booking_states(current.select(*B.STATE_COLUMNS), update)
                      .join(current.select("uuid", F.col("applied_batch").alias("__old")), "uuid", "left")
                      .join(update.select("uuid", F.lit(True).alias("__upd")), "uuid", "left"))
            merged = merged.select(*B.STATE_COLUMNS, F.when(F.col("__upd"), F.lit(batch_id))
                                   .otherwise(F.col("__old")).alias("applied_batch"))
        write_partitions(merged.withColumn("uuid_bucket", bucket), state, "uuid_bucket")
        fresh.select("booking_id", "uuid_bucket").write.mode("append").partitionBy("uuid_bucket").parquet(seen)

    run_merge_stream(read_stream(spark, path, "bookings"), "user_booking_state_upsert", merge, checkpoint)
    return read_partitions(spark, state, "uuid_bucket").select(*B.STATE_COLUMNS)

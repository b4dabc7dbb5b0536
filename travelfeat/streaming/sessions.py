"""Search sessions as visits arrive, each written to the table of closed sessions once.

Sessions are first counted within days, so a batch recounts only the days that
it has visits of. Those that reach into the half hour before or after midnight
are then joined with their neighbours of the next or last day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travelfeat.operators.sessions import GAP_MINUTES
from travelfeat.session import materialize
from travelfeat.sources.sinks import current_partitions, read_partitions, write_partitions
from travelfeat.streaming.jobs import read_stream, run_merge_stream, store_new_rows

# A day's sessions close when a search day more than this many days later has arrived.
SETTLE_DAYS = 5
COLUMNS = ["uuid", "session_start", "last_visit", "n_rows", "n_contexts", "hits"]
_GAP = GAP_MINUTES * 60


def _near_midnight() -> Column:
    """Whether a session within a day may go on before or after it."""
    midnight = F.unix_timestamp(F.col("visit_day").cast("timestamp"))
    return ((F.unix_timestamp("session_start") < midnight + _GAP) | (F.unix_timestamp("last_visit") >= midnight + 86_400 - _GAP))


def sessions_within_days(rows: DataFrame) -> DataFrame:
    """Sessions cut at midnight, by ``visit_day``. Those near midnight have their ``contexts``, to be counted with others.

    The rows of a user's day are gathered once, for finding where sessions begin and for counting them.
    """
    time = F.col("min_visit_start_time")
    order = Window.partitionBy("uuid", "visit_day").orderBy(time)
    before = F.lag(time).over(order)
    begins = before.isNull() | (F.unix_micros(time) - F.unix_micros(before) >= _GAP * 1_000_000)
    visits = (rows.withColumn("begins", F.when(begins, time))
              .withColumn("session_start", F.max("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    parts = visits.groupBy("uuid", "visit_day", "session_start").agg(
        F.max(time).alias("last_visit"), F.count("*").alias("n_rows"), F.collect_set("minimal_sc").alias("contexts"),
        F.sum("hit_counts").alias("hits"))
    return (parts.withColumn("n_contexts", F.size("contexts").cast("long"))
            .select(*COLUMNS, F.when(_near_midnight(), F.col("contexts")).alias("contexts"), "visit_day"))


def joined_over_midnight(parts: DataFrame) -> DataFrame:
    """Whole sessions from those near midnight. A user has two of these a day at most."""
    order = Window.partitionBy("uuid").orderBy("session_start")
    before = F.lag("last_visit").over(order)
    begins = before.isNull() | (F.unix_micros("session_start") - F.unix_micros(before) >= _GAP * 1_000_000)
    numbered = (parts.withColumn("begins", begins.cast("int"))
                .withColumn("number", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("uuid", "number").agg(
        F.min("session_start").alias("session_start"), F.max("last_visit").alias("last_visit"), F.sum("n_rows").alias("n_rows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("contexts")))).cast("long").alias("n_contexts"),
        F.sum("hits").alias("hits")).select(*COLUMNS))


def _settle(spark: SparkSession, out: str, touched: set[_dt.date], newest: _dt.date) -> None:
    """Write the sessions of settled days that are new or touched to ``closed``, and all later ones to ``open``."""
    stored = {_dt.date.fromisoformat(day) for day, write in current_partitions(spark, f"{out}/days").items() if write}
    settled = {day for day in stored if (newest - day).days > SETTLE_DAYS}
    closed = {_dt.date.fromisoformat(day) for day in current_partitions(spark, f"{out}/closed")}
    parts = read_partitions(spark, f"{out}/days", "visit_day")
    over = materialize(joined_over_midnight(parts.where("contexts IS NOT NULL")), "midnight-sessions")
    first, last = F.to_date("session_start"), F.to_date("last_visit")
    # A late visit can change where the sessions around it end.
    around = {day + _dt.timedelta(days=k) for day in touched for k in (-1, 0, 1)}
    long = over.where(first < last).select(F.explode(F.sequence(first, last)).alias("day"), last.alias("last_day"))
    around |= {r.last_day for r in long.where(F.col("day").isin(list(around))).select("last_day").distinct().collect()}
    closing = settled & (around | (settled - closed))

    def ended_on(days: set[_dt.date]) -> DataFrame:
        within = read_partitions(spark, f"{out}/days", "visit_day", only={str(day) for day in days})
        ended = within.where("contexts IS NULL").select(*COLUMNS).union(over.where(last.isin(list(days))))
        return ended.withColumn("last_day", last)

    if closing:
        write_partitions(ended_on(closing), f"{out}/closed", "last_day", sorted(closing))
    write_partitions(ended_on(stored - settled), f"{out}/open")


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    """All sessions, with ``closed``."""
    closed = read_partitions(spark, f"{out}/closed", "last_day") if current_partitions(spark, f"{out}/closed") else None
    still_open = read_partitions(spark, f"{out}/open").select(*COLUMNS, "last_day", F.lit(False).alias("closed"))
    if closed is None:
        return still_open.drop("last_day")
    # After a stop between the two writes, a day that has just closed is in both tables.
    days = [_dt.date.fromisoformat(day) for day in current_partitions(spark, f"{out}/closed")]
    return (closed.select(*COLUMNS, F.lit(True).alias("closed"))
            .union(still_open.where(~F.col("last_day").isin(days)).drop("last_day")))


def search_session_windows(spark: SparkSession, path: str, out: str, checkpoint: str | None = None) -> DataFrame:
    """Sessions per uuid that end after 30 minutes without a visit, with ``closed``.

    Rows without a visit time are left out, and repeated rows count once. A row
    that comes after its session has closed still counts, and corrects the
    closed session. A batch that runs again after a stop changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("min_visit_start_time").isNotNull())
        rows = store_new_rows(spark, timed, f"{out}/rows", "visit_day", F.to_date("min_visit_start_time"),
                              ["uuid", "min_visit_start_time", "minimal_sc", "hit_counts"])
        touched = {r[0] for r in timed.select(F.to_date("min_visit_start_time")).distinct().collect()}
        write_partitions(sessions_within_days(rows), f"{out}/days", "visit_day")
        # The newest search day so far, rows without a visit time included.
        arrived = batch.select(F.max("date_part").alias("newest"))
        if current_partitions(spark, f"{out}/arrived"):
            arrived = arrived.union(read_partitions(spark, f"{out}/arrived")).select(F.max("newest").alias("newest"))
        newest = arrived.first()[0]
        write_partitions(spark.createDataFrame([(newest,)], "newest date"), f"{out}/arrived")
        _settle(spark, out, touched, newest)

    run_merge_stream(read_stream(spark, path, "search_contexts"), "search_session_windows", merge, checkpoint)
    return read_sessions(spark, out)

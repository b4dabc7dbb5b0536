"""Point-in-time joins: the newest values that were known at each row's date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, values: DataFrame, keys: list[str], columns: list[str], day: str = "date_part",
               max_age_days: int | None = None, age: str | None = None) -> DataFrame:
    """Add ``columns`` of ``values`` to each of ``rows``: those of the newest row with the same keys that is not
    newer than ``day``.

    ``values`` has one row per key and day. A row's values come from one row of
    ``values`` together, nulls included. Values older than ``max_age_days`` are
    not used. A row without values keeps nulls; so does one with a null key or
    day. ``age`` names a column for the age of the values in days.

    Rows are not paired with all earlier values of their key: for each key and
    day that occurs in ``rows`` once, the days of both sides are put in one
    order and the last values are carried forward.
    """
    known = values.select(*keys, F.col(day).alias("__day"), F.struct(F.col(day).alias("__since"), *columns).alias("__known"))
    asked = (rows.select(*keys, F.col(day).alias("__day")).distinct()
             .where(" AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, "__day"])))
    # A day's own values sort before the rows that ask for that day.
    both = (known.withColumn("__asks", F.lit(False))
            .unionByName(asked.withColumn("__asks", F.lit(True)), allowMissingColumns=True))
    before = (Window.partitionBy(*keys).orderBy("__day", "__asks")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (both.withColumn("__known", F.last("__known", ignorenulls=True).over(before)).where("__asks")
             .withColumn("__age", F.datediff("__day", "__known.__since")).where(F.col("__age").isNotNull()))
    if max_age_days is not None:
        found = found.where(F.col("__age") <= max_age_days)
    found = found.select(*keys, F.col("__day").alias(day), F.col("__age"), *[F.col(f"__known.{c}").alias(f"__new_{c}") for c in columns])
    joined = rows.join(found, [*keys, day], "left")
    extra = [] if age is None else [F.col("__age").alias(age)]
    replaced = {*columns, age}
    return joined.select(*[c for c in rows.columns if c not in replaced], *[F.col(f"__new_{c}").alias(c) for c in columns], *extra)

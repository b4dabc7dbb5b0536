"""Online lookup tables that are kept up to date by changes.

Each publication adds the keys that are new, changed or gone since the last
one. Unchanged rows are neither compared in full nor written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelfeat.functions.rows import row_key_columns
from travelfeat.session import materialize
from travelfeat.sources.sinks import current_partitions, read_partitions, write_partitions

# With more publications than this on disk, the next one writes the table as a whole.
MOST_VERSIONS = 14


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(value) for value, write in current_partitions(spark, path).items() if write is not None)


def _newest(changes: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``columns`` of each key's newest row, without keys that are gone."""
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct("change", *columns), "version").alias("newest"))
    return newest.where("newest.change <> 'removed'").select(*keys, *[F.col("newest").getField(c).alias(c) for c in columns])


def read_published(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """One row per published key."""
    changes = read_partitions(spark, path, "version")
    columns = [c for c in changes.columns if c not in {*keys, "change", "version", "row_hash"}]
    return _newest(changes, keys, columns)


def publish_changes(rows: DataFrame, path: str, keys: list[str]) -> dict[str, int]:
    """Make the table at ``path`` hold ``rows``, which have one row per key and no null key.

    Returns how many keys were ``added``, ``changed`` and ``removed``. Rows are
    compared by 64-bit hashes, maps by their sorted entries. Readers see the
    old or the new state, never a mix, also after a stop.
    """
    spark, columns = rows.sparkSession, [c for c in rows.columns if c not in keys]
    keyed, comparable = row_key_columns(rows)
    rows = materialize(keyed.withColumn("row_hash", F.xxhash64(*comparable)).select(*rows.columns, "row_hash"), "publication")
    versions = _versions(spark, path)
    change, version = F.lit("added"), (versions[-1] if versions else 0) + 1
    if versions:
        known = _newest(read_partitions(spark, path, "version").select(*keys, "change", "version", "row_hash"), keys, ["row_hash"])
        known = known.withColumnRenamed("row_hash", "known_hash")
        changed = rows.join(known, keys, "full").where(~F.col("row_hash").eqNullSafe(F.col("known_hash")))
        change = (F.when(F.col("known_hash").isNull(), "added").when(F.col("row_hash").isNull(), "removed").otherwise("changed"))
    else:
        changed = rows
    changed = materialize(changed.select(*keys, *columns, "row_hash", change.alias("change")), "changes")
    counts = {"added": 0, "changed": 0, "removed": 0} | dict(changed.groupBy("change").count().collect())
    if len(versions) >= MOST_VERSIONS:
        # All rows in one version; the older versions become empty in the same step.
        write_partitions(rows.withColumns({"change": F.lit("added"), "version": F.lit(version)}), path, "version", versions)
    elif any(counts.values()) or not versions:
        write_partitions(changed.withColumn("version", F.lit(version)), path, "version", [version])
    return counts

"""Table writers: partitions replaced in one step, and key merges.

A replaceable table is a folder with ``data`` (one folder per write), ``columns``
(an empty file that holds the schema) and ``writes`` (which write holds the
current rows of each partition). Read it with ``read_partitions``; ``upkeep``
frees the files of replaced partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The finished writes of this application; only their files may be deleted by it.
written_here: set[str] = set()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_partitions(df: DataFrame, path: str, column: str | None = None, values: list | None = None,
                     gathered: bool = False, alone: bool = False) -> None:
    """Replace partitions of the table at ``path``: those that ``df`` has rows of, and those listed in ``values``.

    A listed value without rows becomes an empty partition. The rows go to a
    folder of their own and take effect all at once, when one small file that
    names them joins ``writes``; after a stop before that, readers still see
    the old partitions. Files of replaced partitions stay on disk. Rows are
    gathered by partition, and adaptive execution splits a large one over
    several tasks; ``gathered`` says that they are in place already, which saves
    moving them, and ``alone`` that all are of the one listed value, which saves
    sorting them too. Without a ``column`` the table is replaced as a whole.
    """
    spark = df.sparkSession
    write = f"w{uuid.uuid4().hex}"
    folder = f"{path}/data/write={write}"
    df.limit(0).write.mode("ignore").parquet(f"{path}/columns")
    if column is None:
        df.write.parquet(folder)
        filled = {None}
    else:
        if alone:
            df.drop(column).write.parquet(f"{folder}/{column}={values[0]}")
        else:
            (df if gathered else df.hint("rebalance", column)).write.partitionBy(column).parquet(folder)
        written = spark.read.schema(df.schema).parquet(folder)
        filled = {r[0] for r in written.select(F.col(column).cast("string")).distinct().collect()}
    emptied = {None if v is None else str(v) for v in values or []} - filled
    number = 1 + (_log(spark, path).agg(F.max("number")).first()[0] or 0)
    _append_log(spark, path, write, [(value, value in filled, write, number) for value in filled | emptied])
    written_here.add(write)


_LOG = "value string, filled boolean, write string, number long"


def _append_log(spark: SparkSession, path: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, _LOG).coalesce(1).write.parquet(f"{path}/writes/{name}")


def _log(spark: SparkSession, path: str) -> DataFrame:
    """All entries of a table's list of writes."""
    try:
        return spark.read.schema(_LOG).option("recursiveFileLookup", "true").parquet(f"{path}/writes")
    except AnalysisException:
        return spark.createDataFrame([], _LOG)


def _newest_entries(spark: SparkSession, path: str) -> list[tuple]:
    """The last entry of each partition."""
    newest = F.max_by(F.struct("filled", "write", "number"), F.struct("number", "write"))
    for attempt in range(5):
        try:
            return [(value, *entry) for value, entry in _log(spark, path).groupBy("value").agg(newest).collect()]
        except PySparkException:
            if attempt == 4:  # entries may have been put together in between; then list them again
                raise
    return []


def shorten_log(spark: SparkSession, path: str) -> None:
    """Write the last entry of each partition once more, so that all older ones can go."""
    name = f"w{uuid.uuid4().hex}"
    _append_log(spark, path, name, _newest_entries(spark, path))
    written_here.add(name)


def current_partitions(spark: SparkSession, path: str) -> dict:
    """The table's partitions by value (as text): the write that holds the rows, or None for an empty partition."""
    return {value: write if filled else None for value, filled, write, _ in _newest_entries(spark, path)}


def read_partitions(spark: SparkSession, path: str, column: str | None = None, only: Collection[str] | None = None,
                    extra: Collection[str] = ()) -> DataFrame:
    """The current rows of a table that ``write_partitions`` has written by ``column``.

    Only the folders of current partitions are listed and read, or of those in
    ``only`` (values as text). ``extra`` names hidden columns such as ``_metadata.file_path``.
    """
    schema = spark.read.parquet(f"{path}/columns").schema
    folders = []
    for value, write in current_partitions(spark, path).items():
        if write is not None and (only is None or value in only):
            part = "" if column is None else f"/{column}={NULL_PARTITION if value is None else value}"
            folders.append(f"{path}/data/write={write}{part}")
    if not folders:
        return spark.createDataFrame([], schema).select("*", *[F.lit(None).alias(name.split(".")[-1]) for name in extra])
    return (spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders)
            .select(*schema.names, *extra))


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, key: list[str], partition_col: str) -> None:
    """Merge ``df`` into the table at ``path`` on ``key``: rows whose key is
    already stored are skipped, new ones appended. Rerunning adds nothing.

    A row that comes again has its old ``partition_col``, so only the
    partitions that ``df`` touches are searched for stored keys.
    """
    new = df
    if path_exists(spark, path):
        touched = df.select(partition_col).distinct()
        stored = spark.read.parquet(path).select(*key, partition_col)
        stored = stored.join(F.broadcast(touched), stored[partition_col].eqNullSafe(touched[partition_col]), "left_semi")
        new = df.join(stored.select(*key), key, "left_anti")
    new.write.mode("append").partitionBy(partition_col).parquet(path)

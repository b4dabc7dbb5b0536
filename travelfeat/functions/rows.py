"""Row-level helpers: exact de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _comparable(col: Column, dt: T.DataType) -> Column:
    """An orderable stand-in for ``col``: maps become sorted entry arrays."""
    if isinstance(dt, T.MapType):
        return F.sort_array(F.map_entries(col))
    if isinstance(dt, T.StructType):
        fields = [_comparable(col.getField(f.name), f.dataType).alias(f.name) for f in dt.fields]
        return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(dt, T.ArrayType) and _has_map(dt.elementType):
        return F.transform(col, lambda e: _comparable(e, dt.elementType))
    return col


def _has_map(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _has_map(dt.elementType)
    return False


def row_key_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add orderable copies of map-typed columns; return the frame and the key names."""
    keys, extra = [], {}
    for field in df.schema.fields:
        if _has_map(field.dataType):
            name = f"__cmp_{field.name}"
            extra[name] = _comparable(F.col(field.name), field.dataType)
            keys.append(name)
        else:
            keys.append(field.name)
    return (df.withColumns(extra) if extra else df), keys


def _only_plain_maps(df: DataFrame) -> bool:
    """Whether maps occur as columns only, not inside structs, arrays or other maps."""
    return not any(_has_map(f.dataType.valueType if isinstance(f.dataType, T.MapType) else f.dataType)
                   for f in df.schema.fields)


def _with_maps(df: DataFrame) -> list[Column]:
    """The columns of ``df``, its maps rebuilt from their sorted entries: grouping then needs no second copy of them."""
    return [F.map_from_entries(f"__cmp_{f.name}").alias(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name)
            for f in df.schema.fields]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows, also for frames holding map columns.

    Spark refuses set operations on maps, so maps are compared through their
    sorted entries. The shuffle hashes every column, so one heavy key does not
    land in a single task.
    """
    keyed, keys = row_key_columns(df)
    if keys == df.columns:
        return df.distinct()
    if _only_plain_maps(df):
        return keyed.select(*keys).distinct().select(*_with_maps(df))
    return keyed.dropDuplicates(keys).select(*df.columns)


def row_digest(df: DataFrame) -> DataFrame:
    """Add ``row_digest``: SHA-256 of the whole row, maps compared by sorted entries."""
    keyed, keys = row_key_columns(df)
    digest = F.sha2(F.to_json(F.struct(*[F.col(k) for k in keys]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)
    return keyed.select(*df.columns, digest.alias("row_digest"))


def gather_days(df: DataFrame, day: str, parts: int, by: list[str]) -> DataFrame:
    """Deal rows out by ``day`` and, within a day, to ``parts`` parts by a hash of ``by``, in column ``__part``.

    Rows that agree in these columns meet in one task. Grouping on them,
    ``__part`` and any others, and writing by day, then move no rows again.
    """
    return df.withColumn("__part", F.pmod(F.xxhash64(*by), F.lit(parts))).repartition(day, "__part")


def count_rows_per_distinct(df: DataFrame, count_name: str = "n_copies") -> DataFrame:
    """One row per distinct row with the number of its copies."""
    keyed, keys = row_key_columns(df)
    if keys == df.columns:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
    if _only_plain_maps(df):
        return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).select(*_with_maps(df), count_name)
    originals = [F.first(c).alias(c) for c in df.columns if c not in keys]
    grouped = keyed.groupBy(*keys).agg(*originals, F.count(F.lit(1)).alias(count_name))
    return grouped.select(*df.columns, count_name)

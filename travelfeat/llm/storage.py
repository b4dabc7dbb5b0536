"""Files and tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from travelfeat.session import checkpoint_root


def new_folder(spark: SparkSession, label: str) -> str:
    """URI of a folder, not yet made, that no other run uses."""
    return f"{checkpoint_root(spark)}/llm/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later branches then share one computation, and a lost executor costs only
    its own tasks.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def create(uri: str):
    """A writable stream at ``uri`` (local, HDFS, S3 or GCS); parent folders are made."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_file(uri: str):
    """A seekable input file at ``uri``."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)

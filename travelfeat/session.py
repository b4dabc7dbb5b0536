"""Session settings and shared storage locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates and timestamps, adaptive execution
# for skewed joins and partition coalescing.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "travelfeat",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Dates are derived from UTC instants throughout; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, taken from ``spark.checkpoint.dir``.

    When a local session names none, a folder under the warehouse directory
    is used. On a cluster that folder may lie on one machine's disk, so a
    missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # getCheckpointDir returns a per-application sub folder; step up one.
        return root.rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, keeping a configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        checkpoint_root(spark)


def table_root(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write.

    ``spark.travelfeat.table.root`` wins; otherwise the session warehouse.
    """
    root = spark.conf.get("spark.travelfeat.table.root", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/travelfeat"
    return root.rstrip("/")


def materialize(df, label: str = "frame"):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()`` but computes the frame a single
    time (an RDD checkpoint recomputes its input to save it) and keeps the
    result columnar, so later branches prune columns and push filters.
    """
    import uuid

    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/materialized/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)

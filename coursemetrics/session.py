"""Session settings and shared scratch folders.

Jobs that must cut lineage or stage files write under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. The library never invents a
machine-local folder; a caller (a test, a notebook) sets the setting when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "coursemetrics", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC clocks and no web UI."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session beside the caller's in which column names differ by case; the caller's time
    zone and number of shuffle partitions carry over."""
    session = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        session.conf.set(key, spark.conf.get(key))
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; fails when none is set."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not yet created)."""
    return f"{checkpoint_root(spark)}/coursemetrics/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written once under the shared checkpoint folder and read back.

    Cuts lineage like a checkpoint, and Spark then knows the size of what it joins.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

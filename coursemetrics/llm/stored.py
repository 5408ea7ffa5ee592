"""Intermediate tables in the shared checkpoint folder.

Writing a step's result and reading it back cuts its lineage: work after it never runs the
step again, and a lost executor costs only the tasks it held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursemetrics.session import scratch_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write the rows as Parquet under the shared folder and return a scan of them."""
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

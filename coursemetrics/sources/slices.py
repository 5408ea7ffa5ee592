"""Tables that single users can be erased from.

A table is stored in slices: within each of its partitions, rows are dealt by a hash of the user, and
every slice is one file in a folder of its own. Erasing users rewrites the slices that hold one of them
and leaves all others as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.session import scratch_dir

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for NULL


def write_slices(df: DataFrame, path: str, key: str, by: Sequence[str] = (), slices: int = 1) -> None:
    """Write the rows partitioned by ``by``, each partition in ``slices`` files by a hash of ``key``.

    A slice should fit a file, so take about a partition's rows divided by a million.
    """
    _write(df.withColumn("slice", F.pmod(F.xxhash64(key), F.lit(slices)).cast("int")), path, by)


def _write(df: DataFrame, path: str, by: Sequence[str]) -> None:
    df.repartition(*by, "slice").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*by, "slice").parquet(path)


def _same(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> Column:
    same = F.lit(True)
    for c in columns:
        same &= a[c].eqNullSafe(b[c])
    return same


def read_slices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("slice")


def erase(spark: SparkSession, path: str, key: str, gone: DataFrame, by: Sequence[str] = ()) -> None:
    """Erase all rows whose ``key`` is in ``gone`` from a table written by ``write_slices``.

    Rows without a key stay, and ids that the table does not hold change nothing. What stays of the
    slices concerned is first written beside the table, under the shared checkpoint folder; if the
    erasure stops after that, the copy still has those rows and running it again finishes the work.
    """
    table, folders = spark.read.parquet(path), [*by, "slice"]
    gone = gone.select(key).distinct()
    touched = scratch_dir(spark, "touched-slices")
    table.join(gone, key, "left_semi").select(*folders).distinct().write.parquet(touched)
    touched = spark.read.schema(table.select(*folders).schema).parquet(touched)
    copy = scratch_dir(spark, "kept-rows")
    table.join(touched, _same(table, touched, folders), "left_semi").join(gone, key, "left_anti").write.parquet(copy)
    kept = spark.read.schema(table.schema).parquet(copy)
    held = kept.select(*folders).distinct()
    emptied = touched.join(held, _same(touched, held, folders), "left_anti").collect()  # folder names only
    _write(kept.select(table.columns), path, by)
    for folder in emptied:
        place = "/".join(f"{c}={_NO_VALUE if folder[c] is None else folder[c]}" for c in folders)
        kept.drop(*folders).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{place}")

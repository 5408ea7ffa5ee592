"""One-pass summaries with bounded error: frequent items and distinct counts.

Both use Spark's own sketches, which are built inside each task and merged, so no values are
gathered. Frequent items are merged in two levels: a job of very many tasks then never sends
all of its sketches to one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGERS = 64


def top_frequent(items: DataFrame, column: str, k: int, eps: float,
                 out_col: str, count_col: str) -> DataFrame:
    """The k items with the largest estimated counts; NULL items are left out.

    With N items, an estimate is never below the true count and exceeds it by at most eps * N.
    """
    # A table of m slots is filled to three quarters and errs by up to 3.5 N / m.
    tracked = max(k, math.ceil(0.75 * 3.5 / eps))
    merged = items.where(F.col(column).isNotNull()).select(F.col(column).alias("item")) \
        .groupBy((F.spark_partition_id() % _MERGERS).alias("merger")) \
        .agg(F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch")) \
        .groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    return merged.select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})"))) \
        .select(F.col("item").alias(out_col), F.col("count").alias(count_col))


def approx_distinct(df: DataFrame, keys: list[str], column: str, out_col: str = "approx") -> DataFrame:
    """Estimated distinct values of ``column`` per key, as a double; small counts are exact.

    The sketch has 2^14 registers (standard error 0.8%) and lists its values while they are few.
    """
    return df.groupBy(*keys).agg(F.coalesce(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(14))), F.lit(0)).cast("double").alias(out_col))

"""Completion ratio and points tiers of the engagement score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points tiers: a completion ratio strictly above 0.9 earns 10, above 0.5 earns 4,
# above 0.25 earns 2; anything else earns 0.
DEFAULT_TIERS: tuple[tuple[float, int], ...] = ((0.9, 10), (0.5, 4), (0.25, 2))
DEFAULT_FLOOR_POINTS = 0


def completion_ratio(watched: Column, total: Column) -> Column:
    """watched / total as a double, a fraction in (0, 1] for a real viewer."""
    return watched.cast("double") / total.cast("double")


def bucket_points(ratio: Column, tiers: Sequence[tuple[float, int]] = DEFAULT_TIERS,
                  floor_points: int = DEFAULT_FLOOR_POINTS) -> Column:
    """Points for a ratio; tier tests are strict, so exactly 0.9 earns the next tier down."""
    expr = None
    for threshold, points in sorted(tiers, key=lambda t: -t[0]):
        cond = ratio > F.lit(float(threshold))
        expr = F.when(cond, F.lit(points).cast("long")) if expr is None else \
            expr.when(cond, F.lit(points).cast("long"))
    if expr is None:
        return F.lit(floor_points).cast("long")
    return expr.otherwise(F.lit(floor_points).cast("long"))

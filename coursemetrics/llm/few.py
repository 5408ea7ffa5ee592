"""Joins of whole texts with a table that has rows for some of them only.

A shuffle join moves every text, also those that find no partner. Here the keys of the other table
first mark places in a broadcast bit map. A text whose place is unmarked has no partner and stays where
it is read. The map has a fixed size: with very many keys more texts are moved in vain, but none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places of the bit map, a power of two; 64 of them make a row of the broadcast table.
PLACES = 1 << 26


def join_few(texts: DataFrame, few: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """The same rows as ``texts.join(few, keys, how)``, for an inner or left join. The keys must have the
    same types on both sides."""
    place = F.xxhash64(*keys).bitwiseAND(F.lit(PLACES - 1))
    marks = (few.select(place.alias("place"))
             .groupBy(F.expr("place >> 6").alias("_marks_at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("_marks")))
    told = (texts.withColumn("_place", place).withColumn("_marks_at", F.expr("_place >> 6"))
            .join(F.broadcast(marks), "_marks_at", "left")
            .withColumn("_met", F.expr("coalesce(_marks & shiftleft(1L, cast(_place & 63 AS int)), 0L) <> 0"))
            .drop("_place", "_marks_at", "_marks"))
    met = told.where("_met").drop("_met").join(few, keys, how)
    return met if how == "inner" else met.unionByName(told.where("NOT _met").drop("_met"), allowMissingColumns=True)

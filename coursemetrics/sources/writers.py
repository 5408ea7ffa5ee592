"""Writers: text records in the legacy printed forms, typed tables and daily partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("null"))


def course_score_record(title: Column, course_id: Column, score: Column) -> Column:
    """``(title,(course_id,score))`` with no added spaces; a NULL title prints as null."""
    return F.concat(F.lit("("), _text(title), F.lit(",("), _text(course_id), F.lit(","),
                    _text(score), F.lit("))"))


def count_word_record(n: Column, word: Column) -> Column:
    """``(n,word)``, the printed form of a ranked keyword."""
    return F.concat(F.lit("("), _text(n), F.lit(","), _text(word), F.lit(")"))


def course_score_lines(scores: DataFrame) -> DataFrame:
    """(line) for each (title, course_id, score) row; equal rows give equal lines."""
    return scores.select(course_score_record(F.col("title"), F.col("course_id"),
                                             F.col("score")).alias("line"))


def keyword_lines(ranked: DataFrame) -> DataFrame:
    """(line) for each (n, word) row, keeping the rows' order."""
    return ranked.select(count_word_record(F.col("n"), F.col("word")).alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write a one-column (line) DataFrame as text files.

    ``single_file`` writes one part file so a small ordered report keeps its order; use it
    only for bounded outputs such as a top-k list.
    """
    out = lines.coalesce(1) if single_file else lines
    out.write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write a typed Parquet table, optionally partitioned into folders by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_daily_partitions(df: DataFrame, path: str, date_col: str = "view_date") -> None:
    """Write into one folder per date; rerunning for a date replaces only that date's folder.

    Dynamic partition overwrite rewrites just the partitions present in ``df``; rows
    without a date land in Spark's default partition folder for NULL values. Rows are
    range-partitioned by date and then by a row hash first, so each task writes a run of
    whole or partial dates: few files per date folder, and a very large date is still
    split over several tasks.
    """
    spread = df.repartitionByRange(F.col(date_col), F.xxhash64(*df.columns))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(date_col).parquet(path)

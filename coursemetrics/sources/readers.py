"""Readers for the platform's file formats: text lines, CSV with a header, positional
comma-separated files, export shards and word lists.

Positional files follow the legacy convention: split at every comma (quotes mean nothing),
drop trailing empty fields, take fields by index. The strict readers fail the job on a
short line or a bad id, as the legacy loader did; the lenient export parser instead sets
such lines aside with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemetrics.functions.parse import (field_at, parse_long_strict,
                                           required_field, split_fields)

# Exact export time format: yyyy-MM-dd HH:mm:ss
EXPORT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``, blank lines included: (line)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_csv_with_header(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """CSV with a header line; column names from the header, every field as text.

    By default an empty field, quoted or not, reads as NULL. ``null_value`` names another
    marker for NULL (such as ``\\N``); a quoted empty field then reads as empty text.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_word_list(spark: SparkSession, path: str, column: str = "word") -> DataFrame:
    """A one-word-per-line file as a distinct set of verbatim entries.

    Entries are kept exactly as written: no trimming, no case folding, and a byte-order
    mark on the first entry stays part of it (Spark's line reader would drop it). Lines end
    at LF, CR or CR LF. A word list is small, so each file is read whole.
    """
    files = spark.read.text(path, wholetext=True).where(F.col("value") != "")
    body = F.regexp_replace(F.col("value"), r"(\r\n|\r|\n)\z", "")
    words = files.select(F.explode(F.split(body, r"\r\n|\r|\n", -1)).alias(column))
    return words.distinct()


def _strict_id(text, what: str):
    value = parse_long_strict(text)
    return F.coalesce(value, F.raise_error(F.concat(
        F.lit(f"invalid {what}: "), F.coalesce(text, F.lit("NULL")))))


def read_positional(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Headerless comma-separated lines read by position into typed columns.

    ``columns`` lists (name, kind) with kind ``"id"`` (strict signed 64-bit integer) or
    ``"text"`` (verbatim). Fields beyond those listed are ignored; a line short of them or
    an id that does not parse fails the job.
    """
    fields = split_fields(F.col("line"))
    out = []
    for index, (name, kind) in enumerate(columns):
        raw = required_field(fields, index, f"line of {path}")
        out.append((_strict_id(raw, name) if kind == "id" else raw).alias(name))
    return read_text_lines(spark, path).select(*out)


def read_chapter_file(spark: SparkSession, path: str) -> DataFrame:
    """(chapter_id, course_id) from a headerless ``chapterId,courseId`` file."""
    return read_positional(spark, path, [("chapter_id", "id"), ("course_id", "id")])


def read_title_file(spark: SparkSession, path: str) -> DataFrame:
    """(course_id, title) from a headerless ``courseId,title`` file; the title is field two."""
    return read_positional(spark, path, [("course_id", "id"), ("title", "text")])


def read_view_shards(spark: SparkSession, pattern: str) -> DataFrame:
    """(user_id, chapter_id) from every shard matching a file pattern, fields after the
    second ignored; a bad line fails the job."""
    return read_positional(spark, pattern, [("user_id", "id"), ("chapter_id", "id")])


def read_export_shards(spark: SparkSession, pattern: str) -> DataFrame:
    """(shard, line_no, line) for every physical line of every shard matching ``pattern``.

    Shards are split over tasks like any text file. Lines are numbered within their split, and
    a first count of lines per split tells where each split starts. A line keeps a carriage
    return that preceded its line feed.
    """
    text = spark.read.text(pattern, lineSep="\n").select(
        F.col("_metadata.file_path").alias("shard"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"))
    sizes = text.groupBy("shard", "start").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy("shard").orderBy("start")) - F.col("size")
    in_split = Window.partitionBy("shard", "start").orderBy("place")
    return text.withColumn("place", F.monotonically_increasing_id()) \
        .withColumn("number", F.row_number().over(in_split)) \
        .join(sizes.select("shard", "start", before.alias("before")), ["shard", "start"]) \
        .select("shard", (F.col("before") + F.col("number")).alias("line_no"), "line")


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``chapter_id``, ``viewed_at`` and ``reason`` to (shard, line_no, line).

    A line is valid (``reason`` NULL) when it has at least two fields after dropping
    trailing empty ones and the first two are a sign and ASCII digits fitting a signed
    64-bit integer. ``viewed_at`` is set only when the third field is exactly
    ``yyyy-MM-dd HH:mm:ss``, taken as UTC whatever the session's time zone. ``reason`` is
    ``fields`` for a line of fewer than two fields, else the names of the ids that fail.
    """
    fields = split_fields(F.col("line"))
    first, second, third = field_at(fields, 0), field_at(fields, 1), field_at(fields, 2)
    user, chapter = parse_long_strict(first), parse_long_strict(second)
    failing = F.concat_ws(",", F.when(user.isNull(), "user_id"), F.when(chapter.isNull(), "chapter_id"))
    reason = F.when(F.size(fields) < 2, "fields").when(failing != "", failing)
    viewed_at = F.when(third.rlike(EXPORT_TIME_PATTERN),
                       third.try_cast("timestamp_ntz"))
    return lines.select("shard", "line_no", "line", user.alias("user_id"),
                        chapter.alias("chapter_id"), viewed_at.alias("viewed_at"),
                        reason.alias("reason"))


def fail_on_invalid(parsed: DataFrame) -> DataFrame:
    """Strict mode: any invalid line fails the job with its shard, number and reason."""
    message = F.concat(F.lit("invalid export line "), F.col("shard"), F.lit(":"),
                       F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"))
    return parsed.withColumn("user_id", F.when(F.col("reason").isNull(), F.col("user_id"))
                             .otherwise(F.raise_error(message).cast("long")))

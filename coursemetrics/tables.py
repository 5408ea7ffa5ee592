"""Named input tables of the platform, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COURSE_TITLES = "course_titles"
COURSE_CHAPTERS = "course_chapters"
CHAPTER_VIEWS = "chapter_views"
VIEW_EXPORT_LINES = "view_export_lines"
SUBTITLE_LINES = "subtitle_lines"
STOP_WORDS = "stop_words"
EXAM_RESULTS = "exam_results"

ALL_TABLES = (COURSE_TITLES, COURSE_CHAPTERS, CHAPTER_VIEWS, VIEW_EXPORT_LINES,
              SUBTITLE_LINES, STOP_WORDS, EXAM_RESULTS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))

"""The jobs as they run over raw files: legacy view shards, headerless catalogue files,
subtitle and stop-word text, and exam CSV. Each job takes input and output locations and
writes its result; ``coursemetrics.__main__`` exposes them on the command line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.operators import engagement as eng
from coursemetrics.operators import exams as ex
from coursemetrics.operators import keywords as kw
from coursemetrics.session import case_sensitive
from coursemetrics.sources import readers, writers


def course_scores_from_files(spark: SparkSession, views_pattern: str, chapters_path: str,
                             titles_path: str) -> DataFrame:
    """Course scores from view shards matched by a pattern and positional catalogue files."""
    views = readers.read_view_shards(spark, views_pattern)
    chapters = readers.read_chapter_file(spark, chapters_path)
    titles = readers.read_title_file(spark, titles_path)
    return eng.course_scores(views, chapters, titles)


def run_course_scores(spark: SparkSession, views_pattern: str, chapters_path: str,
                      titles_path: str, output_path: str, as_text: bool = True) -> None:
    """Write course scores to ``output_path``: printed records or a Parquet table."""
    scores = course_scores_from_files(spark, views_pattern, chapters_path, titles_path)
    if as_text:
        writers.write_lines(writers.course_score_lines(scores), output_path)
    else:
        writers.write_table(scores, output_path)


def top_keywords_from_files(spark: SparkSession, subtitles_path: str, stop_words_path: str,
                            k: int = 10) -> DataFrame:
    """(n, word) of the k most frequent non-stop words of subtitle text files, in rank order."""
    lines = readers.read_text_lines(spark, subtitles_path)
    stop = readers.read_word_list(spark, stop_words_path)
    return kw.top_keywords(lines, stop, k)


def run_top_keywords(spark: SparkSession, subtitles_path: str, stop_words_path: str,
                     output_path: str, k: int = 10) -> None:
    """Write the ranked keywords as ``(n,word)`` lines, in rank order, in one file."""
    ranked = top_keywords_from_files(spark, subtitles_path, stop_words_path, k)
    writers.write_lines(writers.keyword_lines(ranked), output_path, single_file=True)


def run_derive_stopwords(spark: SparkSession, lines: DataFrame, output_path: str) -> None:
    """Write the every-course stop list as a one-word-per-line text file."""
    words = kw.derive_stopwords(lines)
    writers.write_lines(words.select(F.col("word").alias("line")), output_path)


def subject_year_averages_from_csv(spark: SparkSession, exams_csv: str) -> DataFrame:
    """Subject-year means from an exam CSV with a header, asked in SQL, in report order."""
    return ex.subject_year_averages_sql(readers.read_csv_with_header(spark, exams_csv))


def subject_year_pivot_from_csv(spark: SparkSession, exams_csv: str,
                                subjects: Sequence[str] | None = None) -> DataFrame:
    """The year-by-subject means; subjects that differ in case alone have columns of their own."""
    return ex.subject_year_pivot(readers.read_csv_with_header(case_sensitive(spark), exams_csv), subjects)


def run_exam_reports(spark: SparkSession, exams_csv: str, output_path: str) -> None:
    """Write the subject-year averages and the year-by-subject pivot as Parquet tables."""
    root = output_path.rstrip("/")
    writers.write_table(subject_year_averages_from_csv(spark, exams_csv), f"{root}/averages")
    writers.write_table(subject_year_pivot_from_csv(spark, exams_csv), f"{root}/pivot")


def run_export_ingest(spark: SparkSession, shards_pattern: str, output_path: str,
                      strict: bool = False) -> None:
    """Parse legacy export shards: valid rows to ``valid/``, bad lines with reasons to
    ``rejected/``. With ``strict`` the first bad line fails the job instead."""
    parsed = readers.parse_export_lines(readers.read_export_shards(spark, shards_pattern))
    root = output_path.rstrip("/")
    if strict:
        checked = readers.fail_on_invalid(parsed)
        writers.write_table(checked.select("shard", "line_no", "user_id", "chapter_id"), f"{root}/valid")
        return
    parsed = parsed.cache()
    writers.write_table(parsed.where(F.col("reason").isNull())
                        .select("shard", "line_no", "user_id", "chapter_id"), f"{root}/valid")
    writers.write_table(parsed.where(F.col("reason").isNotNull())
                        .select("shard", "line_no", "line", "reason"), f"{root}/rejected")
    parsed.unpersist()


def run_exam_cleaning(spark: SparkSession, exams: DataFrame, output_path: str) -> None:
    """Write the typed exam table to ``clean/`` and invalid rows with reasons to ``rejected/``."""
    clean, rejected = ex.exam_results_clean(exams)
    root = output_path.rstrip("/")
    writers.write_table(clean, f"{root}/clean")
    writers.write_table(rejected, f"{root}/rejected")


def run_subtitle_tokens(spark: SparkSession, lines: DataFrame, output_path: str) -> None:
    """Write the token table (line_id, course_id, chapter_id, word)."""
    writers.write_table(kw.subtitle_tokens(lines), output_path)

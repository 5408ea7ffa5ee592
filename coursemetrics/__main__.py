"""Command-line entry point for the file-based jobs.

Examples::

    python -m coursemetrics course-scores --views 'in/views-*.csv' \
        --chapters in/chapters.csv --titles in/titles.csv --out out/scores
    python -m coursemetrics top-keywords --subtitles in/input.txt \
        --stop-words in/boringwords.txt --out out/keywords
    python -m coursemetrics exam-reports --exams in/students.csv --out out/exams
    python -m coursemetrics export-ingest --shards 'exports/views-*.csv' --out out/ingest
    python -m coursemetrics derive-stopwords --tables /data/tables --out out/boringwords
    python -m coursemetrics clean-exams --tables /data/tables --out out/exams
    python -m coursemetrics subtitle-tokens --tables /data/tables --out out/tokens
"""

from __future__ import annotations

import argparse

from coursemetrics.plans import files
from coursemetrics.session import build_session
from coursemetrics.tables import EXAM_RESULTS, SUBTITLE_LINES, read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coursemetrics")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's by default")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("course-scores", help="engagement score per course")
    p.add_argument("--views", required=True, help="file pattern of the view shards")
    p.add_argument("--chapters", required=True)
    p.add_argument("--titles", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--parquet", action="store_true", help="write a table, not text records")

    p = sub.add_parser("top-keywords", help="most frequent non-stop subtitle words")
    p.add_argument("--subtitles", required=True)
    p.add_argument("--stop-words", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("-k", type=int, default=10)

    p = sub.add_parser("exam-reports", help="subject-year means and pivot from exam CSV")
    p.add_argument("--exams", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("export-ingest", help="parse legacy view export shards")
    p.add_argument("--shards", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--strict", action="store_true", help="fail on the first bad line")

    p = sub.add_parser("derive-stopwords", help="words in every course's subtitles, as a word list")
    p.add_argument("--tables", required=True, help="folder of the Parquet tables")
    p.add_argument("--out", required=True)

    p = sub.add_parser("clean-exams", help="typed exam table and quarantined rows")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("subtitle-tokens", help="token table of the subtitle lines")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(f"coursemetrics-{args.job}", master=args.master)
    if args.job == "course-scores":
        files.run_course_scores(spark, args.views, args.chapters, args.titles, args.out,
                                as_text=not args.parquet)
    elif args.job == "top-keywords":
        files.run_top_keywords(spark, args.subtitles, args.stop_words, args.out, args.k)
    elif args.job == "exam-reports":
        files.run_exam_reports(spark, args.exams, args.out)
    elif args.job == "export-ingest":
        files.run_export_ingest(spark, args.shards, args.out, args.strict)
    elif args.job == "derive-stopwords":
        files.run_derive_stopwords(spark, read_table(spark, args.tables, SUBTITLE_LINES), args.out)
    elif args.job == "clean-exams":
        files.run_exam_cleaning(spark, read_table(spark, args.tables, EXAM_RESULTS), args.out)
    elif args.job == "subtitle-tokens":
        files.run_subtitle_tokens(spark, read_table(spark, args.tables, SUBTITLE_LINES), args.out)


if __name__ == "__main__":
    main()

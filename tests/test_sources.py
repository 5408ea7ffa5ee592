"""Readers and writers over files the tests write themselves, and the command-line jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from coursemetrics.__main__ import main
from coursemetrics.plans import files
from coursemetrics.sources import readers, writers


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_title_file_by_position(spark, tmp_path):
    # made-up titles with a trailing space, quotes, an embedded comma and an empty field
    path = write(str(tmp_path / "titles.csv"),
                 '1,Alpha \n2,"Beta, part 2"\n3,Gamma, part 3\n5,,x\n')
    got = sorted(tuple(r) for r in readers.read_title_file(spark, path).collect())
    assert got == [(1, "Alpha "), (2, '"Beta'), (3, "Gamma"), (5, "")]


@pytest.mark.parametrize("line", ["4,", "4", "", "7.0,x", "99999999999999999999,x", "id,title"])
def test_positional_reader_fails_on_bad_lines(spark, tmp_path, line):
    path = write(str(tmp_path / "titles.csv"), f"1,ok\n{line}\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        readers.read_title_file(spark, path).collect()


def test_view_shards_follow_the_pattern(spark, tmp_path):
    write(str(tmp_path / "in" / "views-1.csv"), "14,96,2020-01-01 10:00:00\n14,97,x\n")
    write(str(tmp_path / "in" / "views-2.csv"), "13,96\n")
    write(str(tmp_path / "in" / "other.csv"), "not,a,view\n")
    got = sorted(tuple(r) for r in readers.read_view_shards(spark, str(tmp_path / "in" / "views-*.csv")).collect())
    assert got == [(13, 96), (14, 96), (14, 97)]


def test_text_lines_keep_blank_lines(spark, tmp_path):
    path = write(str(tmp_path / "input.txt"), "one\n\ntwo\r\nthree")
    assert [r.line for r in readers.read_text_lines(spark, path).collect()] == ["one", "", "two", "three"]


def test_word_list_is_a_verbatim_set(spark, tmp_path):
    # made-up list: a byte-order mark, CR LF endings, repeats, capitals and padding
    path = write(str(tmp_path / "stop.txt"), "\ufeffwe\r\nthe\nthe\nThe\n and\n")
    assert sorted(r.word for r in readers.read_word_list(spark, path).collect()) == \
        [" and", "The", "the", "\ufeffwe"]


def test_csv_with_header_reads_text(spark, tmp_path):
    path = write(str(tmp_path / "students.csv"),
                 "subject,year,score\nMath,2005,80\nArt,2005,\nB.Sc,2006,\"\"\n")
    df = readers.read_csv_with_header(spark, path)
    assert [f.dataType.typeName() for f in df.schema.fields] == ["string"] * 3
    assert [tuple(r) for r in df.collect()] == [("Math", "2005", "80"), ("Art", "2005", None),
                                                ("B.Sc", "2006", None)]


def test_export_shards_are_numbered_and_parsed(spark, tmp_path):
    # made-up export with a header, padding, quotes, decimals, overflow and a trailing CR
    text = ("userId,chapterId,dateAndTime\n7,10,2025-01-02 03:04:05\n 7,10,x\n\"7\",10\n"
            "7.0,10\n7,99999999999999999999\n+7,-10,extra,fields\n7\n\n7,10,2025-01-02T03:04:05Z\r\n")
    write(str(tmp_path / "exports" / "views-000.csv"), text)
    parsed = readers.parse_export_lines(readers.read_export_shards(spark, str(tmp_path / "exports" / "views-*.csv")))
    rows = {r.line_no: (r.user_id, r.chapter_id, r.reason is None, r.viewed_at) for r in parsed.collect()}
    assert len(rows) == 10
    assert rows[2][:3] == (7, 10, True) and rows[2][3] is not None
    assert rows[7][:3] == (7, -10, True)
    assert rows[10][:3] == (7, 10, True) and rows[10][3] is None
    for bad in (1, 3, 4, 5, 6, 8, 9):
        assert rows[bad][2] is False


def test_lines_of_a_shard_read_by_several_tasks_keep_their_numbers(spark, tmp_path):
    write(str(tmp_path / "exports" / "views-000.csv"), "".join(f"{n},{n * n}\n" for n in range(1, 20001)))
    write(str(tmp_path / "exports" / "views-001.csv"), "1,1\n2,4")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = readers.read_export_shards(spark, str(tmp_path / "exports" / "views-*.csv"))
        assert spark.read.text(str(tmp_path / "exports")).rdd.getNumPartitions() > 5
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == 20002
    assert all(r.line == f"{r.line_no},{r.line_no ** 2}" for r in rows)


def test_strict_export_ingest_fails(spark, tmp_path):
    write(str(tmp_path / "exports" / "views-000.csv"), "7,10\nbad\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        files.run_export_ingest(spark, str(tmp_path / "exports" / "views-*.csv"),
                                str(tmp_path / "out"), strict=True)


def test_course_scores_job_from_files(spark, tmp_path):
    write(str(tmp_path / "in" / "views-1.csv"), "14,96,2020\n14,97,2020\n13,96,2020\n13,96,2020\n")
    write(str(tmp_path / "in" / "views-2.csv"), "13,96\n14,99\n13,100\n")
    write(str(tmp_path / "in" / "chapters.csv"),
          "".join(f"{c},{1 if c < 99 else 2 if c == 99 else 3}\n" for c in range(96, 110)))
    write(str(tmp_path / "in" / "titles.csv"), "1,Sketching for beginners\n2,Bread at home\n3,Content\n")
    out = str(tmp_path / "out")
    main(["course-scores", "--views", str(tmp_path / "in" / "views-*.csv"),
          "--chapters", str(tmp_path / "in" / "chapters.csv"),
          "--titles", str(tmp_path / "in" / "titles.csv"), "--out", out])
    lines = sorted(r.line for r in readers.read_text_lines(spark, out).collect())
    assert lines == ["(Bread at home,(2,10))", "(Content,(3,0))", "(Sketching for beginners,(1,6))"]


def test_top_keywords_job_writes_ranked_records(spark, tmp_path):
    write(str(tmp_path / "input.txt"), "The cat and the hat\nA cat!\n\nthe end\n")
    write(str(tmp_path / "boring.txt"), "the\nand\na\n")
    out = str(tmp_path / "out")
    files.run_top_keywords(spark, str(tmp_path / "input.txt"), str(tmp_path / "boring.txt"), out, k=2)
    assert [r.line for r in readers.read_text_lines(spark, out).collect()] == ["(2,cat)", "(1,end)"]


def test_exam_reports_job(spark, tmp_path):
    path = write(str(tmp_path / "students.csv"),
                 "subject,year,score\nMath,2005,80\nMath,2005,61\nMath,2006,abc\nArt,2005,50\n")
    out = str(tmp_path / "out")
    files.run_exam_reports(spark, path, out)
    averages = [tuple(r) for r in spark.read.parquet(f"{out}/averages").orderBy("year", "subject").collect()]
    assert averages == [("Art", "2005", 50.0), ("Math", "2005", 70.5), ("Math", "2006", None)]
    assert spark.read.parquet(f"{out}/pivot").count() == 2


def test_score_records_print_null_titles(spark):
    scores = spark.createDataFrame([(None, 7, 3), ("T", 8, 0)], "title string, course_id long, score long")
    assert sorted(r.line for r in writers.course_score_lines(scores).collect()) == ["(T,(8,0))", "(null,(7,3))"]


def test_table_jobs_write_their_outputs(spark, small_dir, tmp_path):
    out = str(tmp_path)
    main(["derive-stopwords", "--tables", small_dir, "--out", f"{out}/stop"])
    words = [r.line for r in readers.read_text_lines(spark, f"{out}/stop").collect()]
    assert words == sorted(words) and len(words) > 0
    main(["clean-exams", "--tables", small_dir, "--out", f"{out}/exams"])
    clean = spark.read.parquet(f"{out}/exams/clean")
    rejected = spark.read.parquet(f"{out}/exams/rejected")
    raw = spark.read.parquet(f"{small_dir}/exam_results.parquet")
    assert clean.count() + rejected.count() == raw.distinct().count()
    assert rejected.where("reason IS NULL").count() == 0
    main(["subtitle-tokens", "--tables", small_dir, "--out", f"{out}/tokens"])
    assert spark.read.parquet(f"{out}/tokens").columns == ["line_id", "course_id", "chapter_id", "word"]


def test_export_ingest_sets_bad_lines_aside(spark, tmp_path):
    # made-up export shard with a header and one malformed line
    write(str(tmp_path / "exports" / "views-001.csv"),
          "userId,chapterId,dateAndTime\n7,10,2025-01-02 03:04:05\n8,x\n")
    out = str(tmp_path / "out")
    main(["export-ingest", "--shards", str(tmp_path / "exports" / "views-*.csv"), "--out", out])
    valid = [tuple(r) for r in spark.read.parquet(f"{out}/valid").select("line_no", "user_id", "chapter_id").collect()]
    rejected = sorted((r.line_no, r.line) for r in spark.read.parquet(f"{out}/rejected").collect())
    assert valid == [(2, 7, 10)]
    assert rejected == [(1, "userId,chapterId,dateAndTime"), (3, "8,x")]

"""Erasing users from stored tables: what is left, and which files change."""

import glob
import os

import pyarrow.parquet as pq

from coursemetrics.sources import slices


def stored_files(path):
    return {f: (os.stat(f).st_ino, os.stat(f).st_mtime_ns) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def holders(files, users):
    return {f for f in files if users & set(pq.ParquetFile(f).read(["user_id"])["user_id"].to_pylist())}


def test_erased_users_are_gone_and_all_others_stay(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = [(None if i % 50 == 0 else i % 40, f"d{i % 7}" if i % 7 else None, i) for i in range(1000)]
    rows.append((99, "alone", 1))  # the only row of its partition
    table = spark.createDataFrame(rows, "user_id long, day string, n long")
    slices.write_slices(table, path, "user_id", ["day"], slices=5)
    before = stored_files(path)
    assert len(before) == 7 * 5 + 1
    gone = {3, 17, 99, 12345}
    slices.erase(spark, path, "user_id", spark.createDataFrame([(u,) for u in gone], "user_id long"), ["day"])
    after = stored_files(path)
    assert not holders(after, gone)
    got = sorted(map(tuple, slices.read_slices(spark, path).select("user_id", "day", "n").collect()), key=str)
    assert got == sorted((r for r in rows if r[0] not in gone), key=str)
    slices.erase(spark, path, "user_id", spark.createDataFrame([(u,) for u in gone], "user_id long"), ["day"])
    assert stored_files(path) == after


def test_slices_without_erased_users_keep_their_files(spark, tmp_path):
    path = str(tmp_path / "table")
    table = spark.range(200).selectExpr("id AS user_id", "id % 3 AS day")
    slices.write_slices(table, path, "user_id", ["day"], slices=4)
    before, gone = stored_files(path), {8, 9}
    held = holders(before, gone)
    slices.erase(spark, path, "user_id", spark.createDataFrame([(u,) for u in gone], "user_id long"), ["day"])
    after = stored_files(path)
    assert len(held) == 2 and {f for f in before if before[f] != after.get(f)} == held

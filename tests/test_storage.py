"""Stored tables: full replacement, failed writes, version times in other time zones, purged rows."""

import datetime as dt
import glob
import time

import pytest
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_text_ms
from pitwall.operators import storage
from pitwall.operators.storage import newest_version, read_stored, replace_partitions, replace_table, upsert, upsert_latest
from pitwall.plans.audits import result_corrections
from pitwall.session import new_work_dir
from pitwall.sources.tables import read_feed


def test_replacing_removes_partitions_that_are_gone(spark):
    path = new_work_dir(spark, "test-replace")
    replace_table(spark.range(100).withColumn("part", F.col("id") % 10), path, "part")
    replace_table(spark.range(5).withColumn("part", F.lit(3).cast("long")), path, "part")
    assert sorted(r.id for r in read_stored(spark, path).collect()) == [0, 1, 2, 3, 4]
    replace_table(read_stored(spark, path).where("id > 2"), path, "part")  # a table may be computed from itself
    assert sorted(r.id for r in read_stored(spark, path).collect()) == [3, 4]
    replace_table(spark.range(0).withColumn("part", F.col("id")), path, "part")
    assert read_stored(spark, path).count() == 0 and read_stored(spark, path).columns == ["id", "part"]


WRITES = {
    "replace": lambda spark, rows, path: replace_table(rows, path, "part"),
    "partitions": lambda spark, rows, path: replace_partitions(rows, path, "part"),
    "upsert": lambda spark, rows, path: upsert(spark, rows, path, ["id", "part"], "part"),
    "newest": lambda spark, rows, path: upsert_latest(spark, rows, path, ["id", "part"], "part", "day"),
}


@pytest.mark.parametrize("write", WRITES.values(), ids=WRITES)
def test_a_write_that_stops_anywhere_leaves_the_old_table(spark, monkeypatch, write):
    path = new_work_dir(spark, "test-stopped-write")
    table = lambda n, day: spark.range(n).select("id", (F.col("id") % 3).alias("part"), F.lit(day).alias("day"))
    replace_table(table(7, 1), path, "part")
    fails = F.when(F.col("id") < 8, F.col("day")).otherwise(F.raise_error(F.lit("made to fail")).cast("int")).alias("day")
    with pytest.raises(Exception, match="made to fail"):  # while the rows are written
        write(spark, table(9, 2).select("id", "part", fails), path)
    assert {(r.id, r.day) for r in read_stored(spark, path).collect()} == {(i, 1) for i in range(7)}

    def stops(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched, pytest.raises(OSError):  # after all rows are written
        patched.setattr(storage, "_record", stops)
        write(spark, table(9, 2), path)
    assert {(r.id, r.day) for r in read_stored(spark, path).collect()} == {(i, 1) for i in range(7)}
    write(spark, table(9, 2), path)
    assert {(r.id, r.day) for r in read_stored(spark, path).collect()} == {(i, 2) for i in range(9)}


def test_upsert_keeps_the_files_of_other_partitions_and_writes_once(spark):
    path = new_work_dir(spark, "test-upsert")
    rows = lambda *r: spark.createDataFrame(r, "race_id long, value string, bucket string")
    upsert(spark, rows((1, "a", "x:0 %"), (1500, "b", "1")), path, ["race_id"], "bucket")
    before = newest_version(spark, path).folders
    upsert(spark, rows((1500, "c", "1"), (1501, "d", "1")), path, ["race_id"], "bucket")
    after = newest_version(spark, path).folders
    assert len(set(before) & set(after)) == 1 and len(glob.glob(f"{path}/data/*")) == 2
    assert {tuple(r) for r in read_stored(spark, path).collect()} == {(1, "a", "x:0 %"), (1500, "c", "1"), (1501, "d", "1")}


def test_odd_lap_texts_have_no_time(spark):
    # Made-up texts for the test.
    texts = ["1:02.003", "1:02.003\n", "9" * 40 + ":02.003", "99999999:00.000", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(lap_text_ms("t")).collect()] == [62003, None, None, None, None, None]


def test_a_changed_status_is_a_correction(spark, small_dir):
    first = read_feed(spark, small_dir, "results").where("raceId is not null and driverId is not null").limit(1)
    later = first.withColumns({"statusId": F.col("statusId") + 1, "file_date": F.lit("2030-01-06")})
    assert result_corrections(first.union(later)).count() == 1
    assert result_corrections(first.union(later.withColumn("statusId", F.col("statusId") - 1))).count() == 0


def test_a_merge_uses_the_partitions_it_is_told(spark):
    path = new_work_dir(spark, "test-told")
    rows = lambda *r: spark.createDataFrame(r, "id long, day int, part long")
    upsert_latest(spark, rows((1, 1, 0), (2, 1, 1)), path, ["id"], "part", "day")
    upsert_latest(spark, rows((2, 2, 1), (3, 2, 1)), path, ["id"], "part", "day", touched=[1])
    assert {tuple(r) for r in read_stored(spark, path).collect()} == {(1, 1, 0), (2, 2, 1), (3, 2, 1)}

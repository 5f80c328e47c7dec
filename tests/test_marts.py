"""Presentation tables: incremental maintenance against a run-per-delivery loop, season refresh."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from pitwall.operators.storage import newest_version
from pitwall.plans import marts
from pitwall.session import new_work_dir
from pitwall.sources.tables import read_feed


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_equals_one_run_per_delivery(spark, odd_dir):
    deliveries = sorted(r[0] for r in read_feed(spark, odd_dir, "results").select("file_date").distinct().collect())
    warehouse = new_work_dir(spark, "t")
    for day in deliveries:
        marts.race_results_incremental(spark, odd_dir, warehouse, day)
    looped = marts.read_race_results(spark, warehouse).drop("created_date")
    assert _same(looped, marts.race_results_incremental_job(spark, odd_dir).drop("created_date"))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_full_rebuild_reads_back_unchanged(spark, request, folder):
    source = request.getfixturevalue(folder)
    stored = marts.race_results_full_job(spark, source).drop("created_date")
    assert _same(stored, marts.race_results_job(spark, source).drop("created_date"))


def _files(spark, path):
    folders = newest_version(spark, path).folders
    return {p: os.path.getmtime(p) for folder in folders for p in glob.glob(f"{path}/data/{folder}/*.parquet")}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refresh_rewrites_only_touched_seasons(spark, request, folder):
    source = request.getfixturevalue(folder)
    results = read_feed(spark, source, "results")
    deliveries = sorted(r[0] for r in results.select("file_date").distinct().collect())
    day = deliveries[-2]
    warehouse = new_work_dir(spark, "t")
    marts.store_race_results_before(spark, source, warehouse, day)
    base = marts.read_race_results(spark, warehouse)
    marts.store_seasons(marts.driver_standings(base), warehouse, "driver_standings")
    marts.store_seasons(marts.constructor_standings(base), warehouse, "constructor_standings")
    before = _files(spark, marts.presentation_path(warehouse, "driver_standings"))
    touched = marts.refresh_affected_seasons(spark, source, warehouse, day)
    after = _files(spark, marts.presentation_path(warehouse, "driver_standings"))
    for path, stamp in before.items():
        season = int(path.split("race_year=")[1].split("/")[0])
        if season not in touched:
            assert after.get(path) == stamp
    stored = marts.read_standings(spark, warehouse, "driver_standings", marts.DRIVER_STANDINGS_COLUMNS)
    fresh = marts.driver_standings(marts.read_race_results(spark, warehouse))
    assert _same(stored, fresh)


def test_unnamed_drivers_are_set_aside(spark, odd_dir):
    warehouse = new_work_dir(spark, "t")
    marts.store_race_results_before(spark, odd_dir, warehouse, "2099-01-01")
    stored = marts.read_race_results(spark, warehouse)
    assert stored.filter(F.col("driver_name").isNull()).count() == 0
    aside = spark.read.parquet(f"{warehouse}/quarantine/race_results")
    assert aside.filter(F.col("reason") != "null_driver_name").count() == 0

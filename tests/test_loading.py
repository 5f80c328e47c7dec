"""Loads: one delivery, the whole-history fold, and a replay that survives a stop."""

import pytest
from pyspark.sql import functions as F
from pitwall.operators.storage import newest_version, read_stored, upsert
from pitwall.plans.ingest import (
    NoDeliveryRows,
    load_snapshot_delivery,
    read_processed,
)
from pitwall.session import new_work_dir
from pitwall.sources.tables import read_feed


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reloading_a_delivery_changes_nothing(spark, odd_dir):
    warehouse = new_work_dir(spark, "t")
    delivered = read_feed(spark, odd_dir, "results")
    last = delivered.agg(F.max("file_date")).first()[0]
    from pitwall.plans.ingest import load_fact_delivery, store_current_facts

    store_current_facts(spark, "results", delivered, warehouse, last)
    load_fact_delivery(spark, "results", delivered, warehouse, last)
    once = sorted(read_processed(spark, warehouse, "results").drop("ingestion_date").collect())
    load_fact_delivery(spark, "results", delivered, warehouse, last)
    twice = sorted(read_processed(spark, warehouse, "results").drop("ingestion_date").collect())
    assert once == twice


def test_snapshot_load_of_an_empty_delivery_fails_and_keeps_the_table(spark, small_dir):
    warehouse = new_work_dir(spark, "t")
    delivered = read_feed(spark, small_dir, "circuits")
    load_snapshot_delivery(spark, "circuits", delivered, warehouse, "2024-01-07")
    before = read_processed(spark, warehouse, "circuits").count()
    with pytest.raises(NoDeliveryRows):
        load_snapshot_delivery(spark, "circuits", delivered, warehouse, "2024-02-04")
    assert read_processed(spark, warehouse, "circuits").count() == before


def test_upsert_leaves_other_partitions_alone(spark):
    path = new_work_dir(spark, "t")
    # Made-up rows for the test: keys in two partitions; the update touches only partition 1.
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "c")], "k BIGINT, p BIGINT, v STRING")
    upsert(spark, first, path, ["k"], "p")
    untouched = [folder for folder in newest_version(spark, path).folders if folder.endswith("p=2")]
    upsert(spark, spark.createDataFrame([(2, 1, "B"), (4, 1, "d")], "k BIGINT, p BIGINT, v STRING"), path, ["k"], "p")
    assert [folder for folder in newest_version(spark, path).folders if folder.endswith("p=2")] == untouched
    got = sorted(tuple(r) for r in read_stored(spark, path).select("k", "v").collect())
    assert got == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]

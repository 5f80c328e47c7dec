"""The warehouse built from raw files: every table by name, safe to stop and to repeat."""

import threading

import pytest

from pitwall.operators import storage
from pitwall.plans import  warehouse
from pitwall.session import new_work_dir


def test_views_follow_partitions_of_several_writes(spark):
    path = new_work_dir(spark, "t")
    rows = lambda *r: spark.createDataFrame(r, "id long, part string, value int")
    storage.replace_table(rows((1, "a:b", 1), (2, None, 1), (3, "it's", 1)), path, "part")
    storage.replace_partitions(rows((4, "it's", 2)), path, "part")
    spark.sql("CREATE DATABASE IF NOT EXISTS test_views LOCATION '" + new_work_dir(spark, "t") + "'")
    storage.register_view(spark, path, "test_views.mixed")
    view = spark.table("test_views.mixed")
    assert {tuple(r) for r in view.collect()} == {(1, "a:b", 1), (2, None, 1), (4, "it's", 2)}
    storage.replace_table(rows(), path, "part")
    storage.register_view(spark, path, "test_views.mixed")
    assert spark.table("test_views.mixed").count() == 0

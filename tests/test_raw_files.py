"""Raw delivery files: exact round trips, external tables, untyped reads, inference."""


import pytest
from pitwall.session import new_work_dir
from pitwall.sources.feeds import FEEDS


def test_quoted_number_reads_as_null(spark):
    # Made-up JSON line for the test: a number sent as text.
    root = new_work_dir(spark, "raw-test")
    path = f"{root}/results.json"
    spark.createDataFrame([('{"resultId": "218", "raceId": 1, "points": "2.5"}',)], "value STRING") \
        .write.text(path)
    row = spark.read.schema(FEEDS["results"].raw_schema).json(path).first()
    assert row["resultId"] is None and row["points"] is None and row["raceId"] == 1

"""Exploratory queries against their reference SQL, plus the sample and views."""

import pytest
from pyspark.sql import functions as F

from pitwall.plans import exploration as ex
from pitwall.plans.ingest import latest_dimension
from pitwall.sources.tables import read_feed
from tests.oracle import assert_matches_sql

CASES = [
    (ex.races_with_circuits_job, ex.RACES_WITH_CIRCUITS_SQL, None),
    (ex.driver_points_totals_job, ex.DRIVER_POINTS_TOTALS_SQL, None),
    (ex.driver_season_points_job, ex.DRIVER_SEASON_POINTS_SQL, None),
    (ex.results_global_summary_job, ex.RESULTS_GLOBAL_SUMMARY_SQL, None),
    (ex.driver_name_parts_job, ex.DRIVER_NAME_PARTS_SQL, None),
    (ex.driver_birth_months_job, ex.DRIVER_BIRTH_MONTHS_SQL, None),
    (ex.youngest_drivers_job, ex.YOUNGEST_DRIVERS_SQL, None),
    (ex.age_rank_by_nationality_job, ex.AGE_RANK_BY_NATIONALITY_SQL, ["nationality", "dob"]),
    (ex.early_rounds_of_season_job, ex.EARLY_ROUNDS_OF_SEASON_SQL, None),
]


def _without_clock(df):
    return df.drop("created_date")


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql, order):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), sql, source, ordered_by=order)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_views_and_typed_copy_return_the_season_rows(spark, request, folder):
    source = request.getfixturevalue(folder)
    name = f"season_view_{folder}"
    views = _without_clock(ex.season_results_views(spark, source, view_name=name))
    assert_matches_sql(views, ex.SEASON_RESULTS_VIEWS_SQL, source)
    other = spark.newSession()
    assert _without_clock(other.table(f"global_temp.{name}")).exceptAll(views).count() == 0
    assert other.table(f"global_temp.{name}").count() == views.count() == spark.table(name).count()
    full = _without_clock(ex.race_results_typed_copy_job(spark, source))
    rebuilt = _without_clock(ex.race_results_job(spark, source))
    assert full.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(full).count() == 0
    assert views.exceptAll(rebuilt.filter(F.col("race_year") == 2020)).count() == 0
    assert rebuilt.filter(F.col("race_year") == 2020).exceptAll(views).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_nationality_sample_is_distinct_matching_rows(spark, request, folder):
    source = request.getfixturevalue(folder)
    drivers = latest_dimension("drivers", read_feed(spark, source, "drivers")).select(ex.DRIVER_COLUMNS)
    british = drivers.filter(F.col("nationality") == "British")
    sample = ex.british_drivers_sample_job(spark, source)
    assert sample.count() == min(10, british.count())
    assert sample.distinct().count() == sample.count()
    assert sample.exceptAll(british).count() == 0

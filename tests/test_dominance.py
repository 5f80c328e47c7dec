"""Era-neutral scores and dominance analyses against their reference SQL."""

import pytest

from pitwall.plans import dominance, marts
from tests.oracle import assert_matches_sql

CASES = [
    (dominance.dominant_drivers_job, dominance.DOMINANT_DRIVERS_SQL, ["avg_points"]),
    (dominance.dominant_drivers_era_job, dominance.DOMINANT_DRIVERS_ERA_SQL, ["avg_points"]),
    (dominance.dominant_teams_job, dominance.DOMINANT_TEAMS_SQL, ["avg_points"]),
    (dominance.dominant_teams_era_job, dominance.DOMINANT_TEAMS_ERA_SQL, ["avg_points"]),
    (dominance.ranked_drivers_job, dominance.RANKED_DRIVERS_SQL, ["avg_points"]),
    (dominance.ranked_teams_job, dominance.RANKED_TEAMS_SQL, ["avg_points"]),
    (dominance.top_drivers_by_season_job, dominance.TOP_DRIVERS_BY_SEASON_SQL, ["race_year", "avg_points"]),
    (dominance.top_teams_by_season_job, dominance.TOP_TEAMS_BY_SEASON_SQL, ["race_year", "avg_points"]),
    (marts.calculated_race_results_job, marts.CALCULATED_RACE_RESULTS_SQL, None),
    (marts.driver_standings_job, marts.DRIVER_STANDINGS_SQL, None),
    (marts.constructor_standings_job, marts.CONSTRUCTOR_STANDINGS_SQL, None),
]


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql, order):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), sql, source, ordered_by=order)

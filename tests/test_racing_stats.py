"""Racing statistics against their reference SQL."""

import pytest

from pitwall.plans import racing_stats as rs
from tests.oracle import assert_matches_sql

CASES = [
    (rs.season_points_progression_job, rs.SEASON_POINTS_PROGRESSION_SQL),
    (rs.season_champions_job, rs.SEASON_CHAMPIONS_SQL),
    (rs.circuit_winners_job, rs.CIRCUIT_WINNERS_SQL),
    (rs.driver_circuit_performance_job, rs.DRIVER_CIRCUIT_PERFORMANCE_SQL),
    (rs.pit_stop_summary_job, rs.PIT_STOP_SUMMARY_SQL),
    (rs.pit_strategy_outcome_job, rs.PIT_STRATEGY_OUTCOME_SQL),
    (rs.fastest_laps_per_race_job, rs.FASTEST_LAPS_PER_RACE_SQL),
    (rs.race_position_changes_job, rs.RACE_POSITION_CHANGES_SQL),
    (rs.qualifying_best_times_job, rs.QUALIFYING_BEST_TIMES_SQL),
    (rs.qualifying_vs_finish_job, rs.QUALIFYING_VS_FINISH_SQL),
    (rs.teammate_head_to_head_job, rs.TEAMMATE_HEAD_TO_HEAD_SQL),
    (rs.driver_career_summary_job, rs.DRIVER_CAREER_SUMMARY_SQL),
    (rs.race_lap_time_stats_job, rs.RACE_LAP_TIME_STATS_SQL),
    (rs.finish_status_trends_job, rs.FINISH_STATUS_TRENDS_SQL),
    (rs.constructor_points_share_job, rs.CONSTRUCTOR_POINTS_SHARE_SQL),
    (rs.driver_lap_consistency_job, rs.DRIVER_LAP_CONSISTENCY_SQL),
    (rs.grid_to_finish_by_era_job, rs.GRID_TO_FINISH_BY_ERA_SQL),
    (rs.constructor_reliability_job, rs.CONSTRUCTOR_RELIABILITY_SQL),
    (rs.pit_stop_time_by_circuit_job, rs.PIT_STOP_TIME_BY_CIRCUIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), sql, source)

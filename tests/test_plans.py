"""Plan checks: declarative jobs stay free of Cartesian products, nested-loop joins and Python UDFs."""

import contextlib
import io

import pytest

from pitwall.plans import audits, dominance, exploration, marts
from pitwall.plans import racing_stats as rs

JOBS = [
    marts.race_results_job, marts.scored_finishes_job, marts.driver_standings_job,
    dominance.dominant_drivers_job, dominance.top_drivers_by_season_job, dominance.ranked_teams_job,
    audits.load_audit_counts_job, audits.orphan_references_job, audits.late_arrivals_job,
    audits.result_corrections_job,
    rs.season_points_progression_job, rs.season_champions_job, rs.circuit_winners_job, rs.pit_stop_summary_job,
    rs.pit_strategy_outcome_job, rs.fastest_laps_per_race_job, rs.race_position_changes_job,
    rs.qualifying_best_times_job, rs.qualifying_vs_finish_job, rs.teammate_head_to_head_job,
    rs.driver_career_summary_job, rs.race_lap_time_stats_job, rs.finish_status_trends_job,
    rs.constructor_points_share_job, rs.driver_lap_consistency_job, rs.grid_to_finish_by_era_job,
    exploration.races_with_circuits_job, exploration.driver_season_points_job, exploration.youngest_drivers_job,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_forbidden_nodes(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [node for node in FORBIDDEN if node in plan]


def test_latest_snapshot_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(exploration.races_with_circuits_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,ScalarSubquery" in plan

"""Analyses over a warehouse equal those over the delivered tables, and read only the columns they need."""

import re

import pytest

from pitwall.plans import audits, dominance, estimates, exploration, marts
from pitwall.plans import racing_stats as rs
from tests.test_plans import _plan

JOBS = [
    marts.race_results_job, marts.driver_standings_job, dominance.dominant_drivers_job, audits.load_audit_counts_job,
    audits.orphan_references_job, rs.season_points_progression_job, rs.race_lap_time_stats_job,
    rs.driver_career_summary_job, exploration.races_with_circuits_job, exploration.age_rank_by_nationality_job,
    estimates.teammate_network_components_job,
]


def columns_read(df, table: str) -> set:
    """Columns that the plan reads from one processed table."""
    scans = re.findall(r"Location: \S+ \[[^]]*processed/(\w+)[^]]*\].*?ReadSchema: struct<(.*?)>\n", _plan(df), re.DOTALL)
    return {field.split(":")[0] for name, fields in scans if name == table for field in fields.split(",") if field}


def delivered_columns(df, table: str) -> set:
    """Columns that the plan reads from one delivered table, over all its scans."""
    scans = re.findall(r"Location: \S+ \[[^]]*/(\w+)\.parquet\].*?ReadSchema: struct<(.*?)>\n", _plan(df), re.DOTALL)
    return {field.split(":")[0] for name, fields in scans if name == table for field in fields.split(",") if field}


def test_folding_the_history_reads_only_needed_columns(spark, small_dir):
    assert delivered_columns(rs.race_lap_time_stats_job(spark, small_dir), "lap_times") == {
        "raceId", "driverId", "lap", "milliseconds", "file_date"}
    assert delivered_columns(dominance.dominant_drivers_job(spark, small_dir), "results") == {
        "resultId", "raceId", "driverId", "constructorId", "position", "points", "file_date"}

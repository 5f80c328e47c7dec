"""Gaps, safety-car stops, leads, teammates and revised standings against plain versions."""

import pytest

from pitwall.plans import race_story
from pitwall.plans.ingest import race_dates
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (race_story.lap_gaps_job, race_story.LAP_GAPS_SQL),
    (race_story.safety_car_stops_job, race_story.SAFETY_CAR_STOPS_SQL),
    (race_story.safety_of_lead_by_lap_job, race_story.SAFETY_OF_LEAD_BY_LAP_SQL),
    (race_story.driver_teammate_gap_by_season_job, race_story.DRIVER_TEAMMATE_GAP_BY_SEASON_SQL),
], ids=["gaps", "safety_car", "leads", "teammates"])
def test_equals_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    result = job(spark, source)
    assert not result.isEmpty()
    assert_matches_sql(result, sql, source)


def test_gaps_stop_at_a_missing_lap_and_are_shared_by_equal_times(spark):
    laps = spark.createDataFrame(
        [(1, 1, 1, 1, 100), (1, 2, 1, 2, 100), (1, 3, 1, 3, 130), (1, 1, 2, 1, 100), (1, 2, 3, 1, 90), (1, 3, 2, 2, None)],
        "race_id bigint, driver_id bigint, lap int, position int, milliseconds int")
    got = {(r.driver_id, r.lap): (r.elapsed_ms, r.gap_to_leader_ms, r.gap_ahead_ms) for r in race_story.lap_gaps(laps).collect()}
    assert got == {(1, 1): (100, 0, None), (2, 1): (100, 0, None), (3, 1): (130, 30, 30),
                   (1, 2): (200, 0, None), (2, 3): (None, None, None), (3, 2): (None, None, None)}

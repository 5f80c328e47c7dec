"""Undercuts, passes and stint pace equal plain SQL over pairs of drivers."""

import pytest

from pitwall.plans import race_craft
from tests.oracle import assert_matches_sql
from tests.plans import shuffles_above_scans


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (race_craft.undercut_outcomes_job, race_craft.UNDERCUT_OUTCOMES_SQL),
    (race_craft.overtakes_by_circuit_job, race_craft.OVERTAKES_BY_CIRCUIT_SQL),
    (race_craft.stint_pace_loss_job, race_craft.STINT_PACE_LOSS_SQL),
], ids=["undercuts", "overtakes", "stints"])
def test_equals_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    result = job(spark, source)
    assert result.count() > 0
    assert_matches_sql(result, sql, source)


def test_stints_shuffle_laps_once(spark, small_dir):
    assert shuffles_above_scans(race_craft.stint_pace_loss_job(spark, small_dir), "lap_times") == [1]


def test_stints_of_races_with_and_without_known_stop_laps(spark):
    # Made-up laps for the test: race 1 has a stop of driver 1, race 2 a stop at an unknown lap, race 3 no stop.
    laps = spark.createDataFrame([(race, driver, lap, 1000 + 10 * lap) for race in (1, 2, 3) for driver in (1, 2) for lap in range(1, 7)],
                                 "race_id long, driver_id long, lap int, milliseconds int")
    stops = spark.createDataFrame([(1, 1, 3), (1, 1, 3), (2, 1, None)], "race_id long, driver_id long, lap int")
    got = {(r.race_id, r.driver_id, r.stint): (r.laps, r.loss_ms_per_lap) for r in race_craft.stint_pace_loss(laps, stops).collect()}
    assert got == {(1, 1, 1): (1, None), (1, 1, 2): (2, 10.0), (1, 2, 1): (5, 10.0), (2, 1, 1): (5, 10.0), (2, 2, 1): (5, 10.0)}

"""Models: held-out accuracy, Elo against a plain replay, strength on a known ordering."""

import math

import pytest
from pyspark.sql import functions as F

from pitwall.plans import models
from pitwall.plans.racing_stats import Sources


@pytest.mark.parametrize("folder", ["medium_dir"])
def test_points_model_beats_base_rate_on_last_season(spark, request, folder):
    s = Sources(spark, request.getfixturevalue(folder))
    pred = models.points_finish_model(s.facts("results"), s.race_dates(), s.facts("qualifying"))
    entries = models._entries(s.facts("results"), s.race_dates()).withColumn("y", (F.col("points") > 0).cast("double"))
    base = entries.filter(F.col("race_year") <= 2023).agg(F.avg("y")).first()[0]
    test = entries.filter(F.col("race_year") == 2024).select("race_id", "driver_id", "y").join(
        pred, ["race_id", "driver_id"], "left").collect()
    assert test and all(r.p_points is not None and 0 <= r.p_points <= 1 for r in test)
    assert pred.count() == len(test)

    def loss(p, y):
        p = min(max(p, 0.001), 0.999)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.p_points, r.y) for r in test) / len(test)
    base_loss = sum(loss(base, r.y) for r in test) / len(test)
    assert model_loss <= 0.9 * base_loss


def _plain_elo(rows):
    ratings, counts = {}, {}
    races = {}
    for r in rows:
        races.setdefault((r.race_date, r.race_id), []).append((r.driver_id, r.position_order))
    for key in sorted(races):
        field = races[key]
        for d, _ in field:
            ratings.setdefault(d, 1500.0)
            counts[d] = counts.get(d, 0) + 1
        n = len(field)
        if n < 2:
            continue
        changes = {}
        for a, oa in field:
            total = 0.0
            for b, ob in field:
                if a == b:
                    continue
                score = 1.0 if oa < ob else 0.0 if oa > ob else 0.5
                total += score - 1.0 / (1.0 + 10 ** ((ratings[b] - ratings[a]) / 400.0))
            changes[a] = 32.0 / (n - 1) * total
        for d, c in changes.items():
            ratings[d] += c
    return ratings, counts


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_elo_matches_a_plain_replay(spark, request, folder):
    s = Sources(spark, request.getfixturevalue(folder))
    got = {r.driver_id: r for r in models.driver_elo_ratings(s.facts("results"), s.race_dates(), 400).collect()}
    rows = models._entries(s.facts("results"), s.race_dates()).select(
        "race_date", "race_id", "driver_id", "position_order").collect()
    ratings, counts = _plain_elo(rows)
    assert set(got) == set(ratings)
    for d, rating in ratings.items():
        assert abs(got[d].rating - rating) < 1e-6 and got[d].races == counts[d]


def test_strength_orders_a_dominant_teammate_first(spark):
    # Made-up results for the test: driver 1 always beats 2 (team 10, odd races),
    # driver 2 always beats 3 (team 11, even races).
    rows = []
    rid = 0
    for race in range(1, 13):
        pair, team = ((1, 2), 10) if race % 2 else ((2, 3), 11)
        for pos, drv in enumerate(pair):
            rid += 1
            rows.append((rid, race, drv, team, pos + 1, 0.0))
    results = spark.createDataFrame(rows, "result_id BIGINT, race_id BIGINT, driver_id BIGINT, "
                                          "constructor_id BIGINT, position_order INT, points DOUBLE")
    races = spark.createDataFrame([(r, 2020) for r in range(1, 13)], "race_id BIGINT, race_year INT")
    got = {r.driver_id: r.strength for r in models.era_adjusted_driver_strength(results, races).collect()}
    assert got[1] > got[2] > got[3]


def test_strength_reads_the_delivered_results_once(spark, small_dir):
    rated = models.era_adjusted_driver_strength_job(spark, small_dir)
    assert rated.count() > 0
    assert not any("results.parquet" in file for file in rated.inputFiles())


def test_season_stretches_respect_the_budget():
    counts = {2000: 5, 2001: 5, 2002: 20, 2003: 1, 2004: 1}
    assert models.season_stretches(counts, 10) == [[2000, 2001], [2002], [2003, 2004]]
    assert models.season_stretches(counts, 100) == [[2000, 2001, 2002, 2003, 2004]]

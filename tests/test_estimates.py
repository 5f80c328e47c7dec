"""Estimates against exact answers, and components against a brute-force closure."""

import pytest
from pyspark.sql import functions as F

from pitwall.operators.graph import connected_components
from pitwall.plans import estimates as est
from pitwall.plans.racing_stats import Sources


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_distinct_estimates_within_error(spark, request, folder):
    s = Sources(spark, request.getfixturevalue(folder))
    results, races = s.facts("results"), s.dimension("races")
    approx = est.approx_drivers_per_season(results, races)
    exact = (results.join(races.select("race_id", "race_year"), "race_id").groupBy("race_year")
             .agg(F.count_distinct("driver_id").alias("d"), F.count_distinct("constructor_id").alias("t"),
                  F.count(F.lit(1)).alias("n")))
    rows = approx.join(exact, "race_year").collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert r.result_rows == r.n
        for estimate, truth in ((r.drivers_estimate, r.d), (r.teams_estimate, r.t)):
            if truth < 100:
                assert estimate == truth
            else:
                assert abs(estimate - truth) <= 0.05 * truth


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quantiles_within_rank_error(spark, request, folder):
    s = Sources(spark, request.getfixturevalue(folder))
    laps, races = s.facts("lap_times"), s.dimension("races")
    got = {r.circuit_id: r for r in est.lap_time_quantiles_per_circuit(laps, races).collect()}
    timed = (laps.filter(F.col("milliseconds").isNotNull()).join(races.select("race_id", "circuit_id"), "race_id")
             .groupBy("circuit_id").agg(F.sort_array(F.collect_list("milliseconds")).alias("ms")).collect())
    assert len(timed) == len(got)
    for row in timed:
        values, r = row.ms, got[row.circuit_id]
        n = len(values)
        assert r.laps == n
        for estimate, q in ((r.median_ms, 0.5), (r.p90_ms, 0.9)):
            below = sum(v < estimate for v in values)
            at_or_below = sum(v <= estimate for v in values)
            assert below - 0.01 * n <= q * n <= at_or_below + 0.01 * n + 1


def _closure(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_match_union_find(spark):
    # Made-up memberships for the test: a long chain, a star, an isolated member and a self-only group.
    rows = [(i, i // 2) for i in range(40)] + [(100 + i, 500) for i in range(5)] + [(7, 900), (101, 900)]
    members = spark.createDataFrame([(i,) for i in list(range(40)) + [100, 101, 102, 103, 104, 999]], "m BIGINT")
    memberships = spark.createDataFrame(rows, "m BIGINT, g BIGINT")
    got = {r.m: r.component for r in connected_components(members, memberships, "m", ["g"]).collect()}
    by_group = {}
    for m, g in rows:
        by_group.setdefault(g, []).append(m)
    pairs = [(ms[0], x) for ms in by_group.values() for x in ms[1:]]
    assert got == _closure(pairs, [r.m for r in members.collect()])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_teammate_components_match_union_find(spark, request, folder):
    s = Sources(spark, request.getfixturevalue(folder))
    results, races = s.facts("results"), s.dimension("races")
    got = {r.driver_id: (r.component_id, r.component_size)
           for r in est.teammate_network_components(results, races).collect()}
    entries = results.join(races.select("race_id", "race_year"), "race_id").select(
        "driver_id", "race_year", "constructor_id").collect()
    groups = {}
    for e in entries:
        if e.constructor_id is not None:
            groups.setdefault((e.race_year, e.constructor_id), set()).add(e.driver_id)
    pairs = [(min(g), x) for g in groups.values() for x in g]
    expected = _closure(pairs, sorted({e.driver_id for e in entries}))
    assert {k: v[0] for k, v in got.items()} == expected
    sizes = {}
    for comp in expected.values():
        sizes[comp] = sizes.get(comp, 0) + 1
    assert all(v[1] == sizes[v[0]] for v in got.values())

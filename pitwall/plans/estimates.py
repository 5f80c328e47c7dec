"""Cheap estimates and network structure: distinct counts, lap-time quantiles, teammate components.

Distinct counts use mergeable HyperLogLog sketches (exact for small counts,
within a few percent beyond); quantiles use Spark's approximate percentile
with a rank error far below one percent. Both aggregate partially on the map
side, so a circuit or season holding a third of all laps still spreads over
every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.graph import connected_components
from pitwall.plans.racing_stats import Sources

# lg of HLL sketch buckets: 2^12 buckets, about 1.6% standard error.
HLL_LG_K = 12
# Accuracy of approximate percentiles: rank error at most 1 / accuracy of the count.
PERCENTILE_ACCURACY = 10_000


def approx_drivers_per_season(results: DataFrame, races: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct drivers and teams per season, with the exact number of results."""
    return (results.join(races.select("race_id", "race_year"), "race_id").groupBy("race_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_k)).alias("drivers_estimate"),
        F.hll_sketch_estimate(F.hll_sketch_agg("constructor_id", lg_k)).alias("teams_estimate"),
        F.count(F.lit(1)).alias("result_rows")))


def approx_drivers_per_season_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct drivers and teams per season, with exact result counts."""
    s = Sources(spark, source_dir)
    return approx_drivers_per_season(s.facts("results", "constructor_id"), s.dimension("races"))


def lap_time_quantiles_per_circuit(laps: DataFrame, races: DataFrame,
                                   accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per circuit: exact timed-lap count and approximate median and 90th-percentile lap times."""
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (laps.filter(F.col("milliseconds").isNotNull()).select("race_id", "milliseconds")
            .join(races.select("race_id", "circuit_id"), "race_id")
            .groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("q"))
            .select("circuit_id", "laps", F.col("q")[0].cast("int").alias("median_ms"),
                    F.col("q")[1].cast("int").alias("p90_ms")))


def lap_time_quantiles_per_circuit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile lap times per circuit."""
    s = Sources(spark, source_dir)
    return lap_time_quantiles_per_circuit(s.facts("lap_times", "milliseconds"), s.dimension("races"))


def teammate_network_components(results: DataFrame, races: DataFrame) -> DataFrame:
    """Drivers grouped into components linked by chains of teammates (same team, same season)."""
    entries = results.select("race_id", "driver_id", "constructor_id").join(
        races.select("race_id", "race_year"), "race_id")
    memberships = entries.filter(F.col("constructor_id").isNotNull()).select(
        "driver_id", "race_year", "constructor_id")
    components = connected_components(entries.select("driver_id"), memberships, "driver_id",
                                      ["race_year", "constructor_id"])
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (components.join(sizes, "component")
            .select("driver_id", F.col("component").alias("component_id"), "component_size"))


def teammate_network_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers grouped into components linked by chains of teammates."""
    s = Sources(spark, source_dir)
    return teammate_network_components(s.facts("results", "constructor_id"), s.dimension("races"))



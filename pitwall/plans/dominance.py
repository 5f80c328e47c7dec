"""Era-neutral dominance of drivers and teams.

Every analysis reads the top-ten finishes scored by ``calculated_race_results``
(11 - position). ``total_races`` counts a group's top-ten finishes, not races,
so a team can add several per race; thresholds are strict and apply after any
season filter. Names are compared exactly and a NULL name is one group.

The all-time ranking runs on one row per driver or team, so its global window
is small whatever the size of the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.ranking import competition_rank
from pitwall.plans.marts import scored_finishes_job
from pitwall.plans.sql_common import SCORED_SQL_PREFIX

DRIVER = "driver_name"
TEAM = "team_name"


def _measures():
    return [F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("bigint").alias("total_points"),
            F.avg("calculated_points").alias("avg_points")]


def dominance(scored: DataFrame, by: str, min_races: int, first_year: int | None = None,
              last_year: int | None = None) -> DataFrame:
    """Groups with more than ``min_races`` top-ten finishes, best average first."""
    if first_year is not None or last_year is not None:
        scored = scored.filter(F.col("race_year").between(first_year, last_year))
    return (scored.groupBy(by).agg(*_measures())
            .filter(F.col("total_races") > min_races)
            .orderBy(F.col("avg_points").desc()))


def ranked(scored: DataFrame, by: str, min_races: int, rank_name: str) -> DataFrame:
    """:func:`dominance` plus the competition rank of the average among kept groups."""
    kept = scored.groupBy(by).agg(*_measures()).filter(F.col("total_races") > min_races)
    return competition_rank(kept, rank_name, [], [F.col("avg_points").desc()]).orderBy(
        F.col("avg_points").desc())


def top_by_season(scored: DataFrame, by: str, min_races: int, rank_name: str, k: int) -> DataFrame:
    """Per-season measures of the groups ranked ``<= k`` all-time (ties at k included).

    Season totals are aggregated once; the all-time totals that pick the leaders
    are sums of the season totals, so the scored rows are read in one pass.
    """
    seasons = scored.groupBy("race_year", by).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"))
    all_time = (seasons.groupBy(by)
                .agg(F.sum("total_races").alias("total_races"), F.sum("total_points").alias("total_points"))
                .filter(F.col("total_races") > min_races)
                .withColumn("avg_points", F.col("total_points") / F.col("total_races")))
    leaders = (competition_rank(all_time, rank_name, [], [F.col("avg_points").desc()])
               .filter((F.col(rank_name) <= k) & F.col(by).isNotNull()).select(by))
    return (seasons.join(leaders, by, "left_semi")
            .withColumn("avg_points", F.col("total_points") / F.col("total_races"))
            .select("race_year", by, "total_races", "total_points", "avg_points")
            .orderBy("race_year", F.col("avg_points").desc()))


def dominant_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return dominance(scored, DRIVER, min_races)


def dominant_drivers_era(scored: DataFrame, first_year: int = 2011, last_year: int = 2020,
                         min_races: int = 50) -> DataFrame:
    return dominance(scored, DRIVER, min_races, first_year, last_year)


def dominant_teams(scored: DataFrame, min_races: int = 100) -> DataFrame:
    return dominance(scored, TEAM, min_races)


def dominant_teams_era(scored: DataFrame, first_year: int = 2011, last_year: int = 2020,
                       min_races: int = 100) -> DataFrame:
    return dominance(scored, TEAM, min_races, first_year, last_year)


def ranked_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return ranked(scored, DRIVER, min_races, "driver_rank")


def ranked_teams(scored: DataFrame, min_races: int = 100) -> DataFrame:
    return ranked(scored, TEAM, min_races, "team_rank")


def top_drivers_by_season(scored: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    return top_by_season(scored, DRIVER, min_races, "driver_rank", k)


def top_teams_by_season(scored: DataFrame, k: int = 5, min_races: int = 100) -> DataFrame:
    return top_by_season(scored, TEAM, min_races, "team_rank", k)


def dominant_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers with more than 50 top-ten finishes, by average era-neutral score."""
    return dominant_drivers(scored_finishes_job(spark, source_dir))


def dominant_drivers_era_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dominant drivers of 2011-2020."""
    return dominant_drivers_era(scored_finishes_job(spark, source_dir))


def dominant_teams_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams with more than 100 top-ten finishes, by average era-neutral score."""
    return dominant_teams(scored_finishes_job(spark, source_dir))


def dominant_teams_era_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dominant teams of 2011-2020."""
    return dominant_teams_era(scored_finishes_job(spark, source_dir))


def ranked_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time dominant drivers with their competition rank by average score."""
    return ranked_drivers(scored_finishes_job(spark, source_dir))


def ranked_teams_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time dominant teams with their competition rank by average score."""
    return ranked_teams(scored_finishes_job(spark, source_dir))


def top_drivers_by_season_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season-by-season measures of the ten highest-ranked dominant drivers (ties included)."""
    return top_drivers_by_season(scored_finishes_job(spark, source_dir))


def top_teams_by_season_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season-by-season measures of the five highest-ranked dominant teams (ties included)."""
    return top_teams_by_season(scored_finishes_job(spark, source_dir))


# Reference SQL of the analyses, over the delivered tables (see ``sql_common``).
_MEASURES_SQL = ("count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points, "
                 "avg(calculated_points) AS avg_points")


def _dominance_sql(by: str, min_races: int, years: tuple | None = None) -> str:
    where = f"WHERE race_year BETWEEN {years[0]} AND {years[1]} " if years else ""
    return (f"{SCORED_SQL_PREFIX}SELECT {by}, {_MEASURES_SQL} FROM scored {where}"
            f"GROUP BY {by} HAVING count(*) > {min_races} ORDER BY avg_points DESC")


def _ranked_sql(by: str, min_races: int, rank_name: str) -> str:
    return (f"{SCORED_SQL_PREFIX}SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name} "
            f"FROM (SELECT {by}, {_MEASURES_SQL} FROM scored GROUP BY {by} HAVING count(*) > {min_races}) "
            "ORDER BY avg_points DESC")


def _trend_sql(by: str, min_races: int, rank_name: str, k: int) -> str:
    leaders = (f"SELECT {by} FROM (SELECT {by}, rank() OVER (ORDER BY avg(calculated_points) DESC) AS rk "
               f"FROM scored GROUP BY {by} HAVING count(*) > {min_races}) WHERE rk <= {k} AND {by} IS NOT NULL")
    return (f"{SCORED_SQL_PREFIX}SELECT race_year, {by}, {_MEASURES_SQL} FROM scored WHERE {by} IN ({leaders}) "
            f"GROUP BY race_year, {by} ORDER BY race_year, avg_points DESC")


DOMINANT_DRIVERS_SQL = _dominance_sql(DRIVER, 50)
DOMINANT_DRIVERS_ERA_SQL = _dominance_sql(DRIVER, 50, (2011, 2020))
DOMINANT_TEAMS_SQL = _dominance_sql(TEAM, 100)
DOMINANT_TEAMS_ERA_SQL = _dominance_sql(TEAM, 100, (2011, 2020))
RANKED_DRIVERS_SQL = _ranked_sql(DRIVER, 50, "driver_rank")
RANKED_TEAMS_SQL = _ranked_sql(TEAM, 100, "team_rank")
TOP_DRIVERS_BY_SEASON_SQL = _trend_sql(DRIVER, 50, "driver_rank", 10)
TOP_TEAMS_BY_SEASON_SQL = _trend_sql(TEAM, 100, "team_rank", 5)

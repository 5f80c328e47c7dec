"""Exploratory queries: filters, joins, aggregates, windows and views a user runs ad hoc.

They read the latest processed snapshots or the race results table and are
single declarative plans; Spark pushes their filters into the Parquet scans.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import month_name
from pitwall.operators.ranking import competition_rank
from pitwall.operators.storage import register_view
from pitwall.plans.ingest import current_table
from pitwall.plans.marts import RACE_RESULTS_COLUMNS, presentation_path, race_results_job, store_race_results
from pitwall.plans.sql_common import (
    RACE_RESULTS_SQL_PREFIX,
    latest_snapshot_cte,
    race_start_sql,
    with_ctes,
)
from pitwall.session import new_work_dir

DRIVER_COLUMNS = ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"]


def _drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_table(spark, source_dir, "drivers")


def races_with_circuits(races: DataFrame, circuits: DataFrame, season: int = 2019) -> DataFrame:
    """One season's races with their circuit's name, location and country."""
    return (races.filter(F.col("race_year") == season)
            .join(circuits.select("circuit_id", F.col("name").alias("circuit_name"), "location", "country"),
                  "circuit_id")
            .select("race_id", "circuit_name", "location", "country", F.col("name").alias("race_name"), "round"))


def races_with_circuits_job(spark: SparkSession, source_dir: str, season: int = 2019) -> DataFrame:
    """The 2019 races with their circuit's name, location and country."""
    return races_with_circuits(current_table(spark, source_dir, "races"),
                               current_table(spark, source_dir, "circuits"), season)


def driver_points_totals(race_results: DataFrame) -> DataFrame:
    """Points and distinct races per driver over the whole race results table."""
    return (race_results.groupBy("driver_name")
            .agg(F.sum("points").alias("total_points"), F.count_distinct("race_id").alias("number_of_races"))
            .orderBy(F.col("total_points").desc()))


def driver_points_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points and distinct races per driver over the whole race results."""
    return driver_points_totals(race_results_job(spark, source_dir))


def driver_season_points(race_results: DataFrame, seasons: tuple = (2019, 2020), descending: bool = True) -> DataFrame:
    """Points, distinct races and points rank per driver within chosen seasons."""
    totals = (race_results.filter(F.col("race_year").isin(list(seasons))).groupBy("race_year", "driver_name")
              .agg(F.sum("points").alias("total_points"), F.count_distinct("race_id").alias("number_of_races")))
    order = F.col("total_points").desc() if descending else F.col("total_points").asc()
    return competition_rank(totals, "driver_rank", ["race_year"], [order])


def driver_season_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points, distinct races and points rank per driver in 2019 and 2020."""
    return driver_season_points(race_results_job(spark, source_dir))


def results_global_summary(race_results: DataFrame) -> DataFrame:
    """Whole-table totals in one row."""
    return race_results.agg(F.count(F.lit(1)).alias("result_rows"), F.sum("points").alias("total_points"),
                            F.count_distinct("race_id").alias("distinct_races"),
                            F.count_distinct("driver_name").alias("distinct_drivers"),
                            F.max("points").alias("max_points"))


def results_global_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-table totals of the race results in one row."""
    return results_global_summary(race_results_job(spark, source_dir))


def nationality_sample(drivers: DataFrame, nationality: str = "British", n: int = 10) -> DataFrame:
    """Up to ``n`` drivers of one nationality (exact match), as a quick look."""
    return drivers.filter(F.col("nationality") == nationality).select(DRIVER_COLUMNS).limit(n)


def british_drivers_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten drivers whose nationality is exactly 'British'."""
    return nationality_sample(_drivers(spark, source_dir))


def driver_name_parts(drivers: DataFrame) -> DataFrame:
    """First name and surname as the first and second space-separated pieces of the name."""
    pieces = F.split(F.col("name"), " ")
    return drivers.select("driver_id", F.get(pieces, 0).alias("first_name"), F.get(pieces, 1).alias("surname"))


def driver_name_parts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First name and surname: the first and second space-separated pieces of the name."""
    return driver_name_parts(_drivers(spark, source_dir))


def driver_birth_months(drivers: DataFrame) -> DataFrame:
    """Birth date as dd-MM-yyyy text with the month's number and English name."""
    return drivers.select("driver_id", F.date_format("dob", "dd-MM-yyyy").alias("dob_text"),
                          F.month("dob").alias("birth_month_number"), month_name(F.month("dob")).alias("birth_month"))


def driver_birth_months_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver's birth date as dd-MM-yyyy with the month's number and name."""
    return driver_birth_months(_drivers(spark, source_dir))


def youngest_drivers(drivers: DataFrame) -> DataFrame:
    """Every driver born on the latest birth date on record."""
    latest = drivers.agg(F.max("dob")).scalar()
    return drivers.filter(F.col("dob") == latest).select(DRIVER_COLUMNS)


def youngest_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every driver born on the latest birth date on record."""
    return youngest_drivers(_drivers(spark, source_dir))


def age_rank_by_nationality(drivers: DataFrame) -> DataFrame:
    """Rank by age within nationality, oldest first; unknown birth dates rank first."""
    # Ranks come from counts by birth date, so drivers of one nationality need not be sorted in one task.
    by_date = drivers.groupBy("nationality", "dob").agg(F.count("*").alias("born"))
    older = Window.partitionBy("nationality").orderBy(F.col("dob").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_date.select(F.col("nationality").alias("n"), F.col("dob").alias("d"),
                           (F.coalesce(F.sum("born").over(older), F.lit(0)) + 1).cast("int").alias("age_rank"))
    ranked = drivers.join(ranks, F.col("nationality").eqNullSafe(F.col("n")) & F.col("dob").eqNullSafe(F.col("d")))
    return ranked.select("driver_id", "nationality", "name", "dob", "age_rank").orderBy(
        F.col("nationality").asc_nulls_first(), F.col("dob").asc_nulls_first())


def age_rank_by_nationality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers ranked by age within nationality, oldest first."""
    return age_rank_by_nationality(_drivers(spark, source_dir))


def early_rounds(races: DataFrame, seasons=(2019,), max_round: int = 5) -> DataFrame:
    """Races of the given seasons up to a round. ``seasons`` is a list of years or a ``range``.

    A range becomes an inclusive BETWEEN, a list an IN; several are OR-ed.
    """
    groups = seasons if isinstance(seasons, list) and seasons and isinstance(seasons[0], (list, range)) else [seasons]
    cond = None
    for group in groups:
        c = (F.col("race_year").between(group.start, group.stop - 1) if isinstance(group, range)
             else F.col("race_year").isin(list(group)))
        cond = c if cond is None else cond | c
    return (races.filter(cond & (F.col("round") <= max_round))
            .select("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp"))


def early_rounds_of_season_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five rounds of 2019 from the latest races snapshot."""
    return early_rounds(current_table(spark, source_dir, "races"))


def season_results_views(spark: SparkSession, source_dir: str, season: int = 2020,
                         view_name: str | None = None) -> DataFrame:
    """One season of race results through a session, an application-wide and a catalog view.

    The session and application-wide views are named ``view_name`` (the latter
    in ``global_temp``, readable from any session of the application). The
    stored race_results table is made readable by name in a database of its
    own; the three views select the season from it. The rows
    are returned through the permanent view.
    """
    warehouse = new_work_dir(spark, "views")
    store_race_results(race_results_job(spark, source_dir), warehouse)
    tag = uuid.uuid4().hex[:10]
    database = f"pitwall_views_{tag}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse}/catalog'")
    table = f"{database}.race_results"
    register_view(spark, presentation_path(warehouse, "race_results"), table)
    season_rows = spark.table(table).filter(F.col("race_year") == season).select(RACE_RESULTS_COLUMNS)
    view_name = view_name or f"season_results_{tag}"
    season_rows.createOrReplaceTempView(view_name)
    season_rows.createOrReplaceGlobalTempView(view_name)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.season_results AS SELECT {', '.join(RACE_RESULTS_COLUMNS)} "
              f"FROM {table} WHERE race_year = {int(season)}")
    return spark.table(f"{database}.season_results")


def season_results_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2020 race results read through session, application-wide and catalog views."""
    return season_results_views(spark, source_dir)


def race_results_typed_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store race results in a declared external table (filled by position) and as a query-created table.

    The query-created table uses ``CREATE TABLE IF NOT EXISTS ... AS``, so an
    existing table is left as it is. Returns the declared table's rows.
    """
    warehouse = new_work_dir(spark, "typed-copy")
    database = f"pitwall_copy_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse}/catalog'")
    columns = ("race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, "
               "driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, grid INT, "
               "fastest_lap INT, race_time STRING, points DOUBLE, position INT, file_date STRING, "
               "created_date TIMESTAMP")
    declared = f"{database}.race_results_declared"
    spark.sql(f"CREATE TABLE {declared} ({columns}) USING parquet LOCATION '{warehouse}/declared'")
    rows = race_results_job(spark, source_dir)
    rows.write.insertInto(declared)
    rows.createOrReplaceTempView(f"race_results_source_{database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.race_results_ctas USING parquet "
              f"LOCATION '{warehouse}/ctas' AS SELECT * FROM race_results_source_{database}")
    return spark.table(declared)


def race_results_typed_copy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race results stored in a declared external table and a query-created table."""
    return race_results_typed_copy(spark, source_dir)


# ---------------------------------------------------------------------------
# Reference SQL over the delivered tables (see ``sql_common``).
# ---------------------------------------------------------------------------

_LATEST = with_ctes(latest_snapshot_cte("races"), latest_snapshot_cte("circuits"), latest_snapshot_cte("drivers"))
_DRIVERS = ("driverId AS driver_id, driverRef AS driver_ref, number, code, "
            "name.forename || ' ' || name.surname AS name, dob, nationality")

RACES_WITH_CIRCUITS_SQL = _LATEST + (
    "SELECT r.raceId AS race_id, c.name AS circuit_name, c.location, c.country, r.name AS race_name, r.round "
    "FROM latest_races r JOIN latest_circuits c ON r.circuitId = c.circuitId WHERE r.year = 2019")

DRIVER_POINTS_TOTALS_SQL = RACE_RESULTS_SQL_PREFIX + (
    "SELECT driver_name, sum(points) AS total_points, count(DISTINCT race_id) AS number_of_races "
    "FROM race_results GROUP BY driver_name ORDER BY total_points DESC")

DRIVER_SEASON_POINTS_SQL = RACE_RESULTS_SQL_PREFIX + (
    "SELECT race_year, driver_name, sum(points) AS total_points, count(DISTINCT race_id) AS number_of_races, "
    "CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC) AS INTEGER) AS driver_rank "
    "FROM race_results WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name")

RESULTS_GLOBAL_SUMMARY_SQL = RACE_RESULTS_SQL_PREFIX + (
    "SELECT count(*) AS result_rows, sum(points) AS total_points, count(DISTINCT race_id) AS distinct_races, "
    "count(DISTINCT driver_name) AS distinct_drivers, max(points) AS max_points FROM race_results")

DRIVER_NAME_PARTS_SQL = _LATEST + (
    "SELECT driverId AS driver_id, string_split(n, ' ')[1] AS first_name, "
    "CASE WHEN len(string_split(n, ' ')) >= 2 THEN string_split(n, ' ')[2] END AS surname "
    "FROM (SELECT driverId, name.forename || ' ' || name.surname AS n FROM latest_drivers)")

DRIVER_BIRTH_MONTHS_SQL = _LATEST + (
    "SELECT driverId AS driver_id, strftime(dob, '%d-%m-%Y') AS dob_text, CAST(month(dob) AS INTEGER) "
    "AS birth_month_number, monthname(dob) AS birth_month FROM latest_drivers")

YOUNGEST_DRIVERS_SQL = _LATEST + (
    f"SELECT {_DRIVERS} FROM latest_drivers WHERE dob = (SELECT max(dob) FROM latest_drivers)")

AGE_RANK_BY_NATIONALITY_SQL = _LATEST + (
    "SELECT driverId AS driver_id, nationality, name.forename || ' ' || name.surname AS name, dob, "
    "CAST(rank() OVER (PARTITION BY nationality ORDER BY dob ASC NULLS FIRST) AS INTEGER) AS age_rank "
    "FROM latest_drivers ORDER BY nationality ASC NULLS FIRST, dob ASC NULLS FIRST")

EARLY_ROUNDS_OF_SEASON_SQL = _LATEST + (
    "SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, "
    f"{race_start_sql()} AS race_timestamp FROM latest_races WHERE year IN (2019) AND round <= 5")

SEASON_RESULTS_VIEWS_SQL = RACE_RESULTS_SQL_PREFIX + "SELECT * FROM race_results WHERE race_year = 2020"

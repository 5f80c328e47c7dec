"""Presentation tables: race results, season standings and era-neutral scores.

``race_results`` joins current results to the latest snapshots of races,
circuits, drivers and constructors. Standings aggregate it per season and rank
by points, then wins. ``calculated_race_results`` scores every top-ten finish
11 - position so that seasons with different points scales compare.

Joins are left to Spark: dimension snapshots are small and are broadcast when
their measured size is under the session's threshold; otherwise they are
shuffled, with adaptive execution splitting skewed keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import clock_column
from pitwall.operators.dedupe import all_not_null, keep_first
from pitwall.operators.ranking import competition_rank
from pitwall.operators.storage import read_stored, replace_partitions, replace_table, upsert
from pitwall.plans.ingest import current_table, dedupe_delivery, latest_dimension, process_snapshot, race_bucket
from pitwall.plans.sql_common import RACE_RESULTS_SQL_PREFIX, SCORED_RESULT_COLUMNS, SCORED_SQL_PREFIX
from pitwall.session import materialize, new_work_dir
from pitwall.sources.feeds import FEEDS
from pitwall.sources.tables import read_feed, row_order

RACE_RESULTS_COLUMNS = ["race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
                        "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
                        "points", "position", "file_date", "created_date"]


class Dimensions:
    """Latest processed snapshots of the four dimension feeds, optionally as of a delivery."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: str | None = None):
        def read(name: str) -> DataFrame:
            if as_of is None:
                return current_table(spark, source_dir, name)
            return latest_dimension(name, read_feed(spark, source_dir, name), as_of)

        self.races, self.circuits = read("races"), read("circuits")
        self.drivers, self.constructors = read("drivers"), read("constructors")


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Results joined to race, circuit, driver and team; unmatched results drop out."""
    race = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                        F.col("race_timestamp").alias("race_date"), "circuit_id")
    circuit = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    driver = drivers.select("driver_id", F.col("name").alias("driver_name"),
                            F.col("number").alias("driver_number"),
                            F.col("nationality").alias("driver_nationality"))
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    facts = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                           F.col("time").alias("race_time"), "points", "position", "file_date")
    joined = (facts.join(race.join(circuit, "circuit_id"), "race_id")
              .join(driver, "driver_id")
              .join(team, "constructor_id"))
    return joined.withColumn("created_date", clock_column(clock)).select(RACE_RESULTS_COLUMNS)


def race_results_job(spark: SparkSession, source_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Race results over all current results and the latest dimension snapshots."""
    dims = Dimensions(spark, source_dir)
    results = current_table(spark, source_dir, "results")
    return race_results(results, dims.races, dims.circuits, dims.drivers, dims.constructors, clock)


def _standings(race_results_df: DataFrame, keys: list) -> DataFrame:
    totals = race_results_df.groupBy("race_year", *keys).agg(
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return competition_rank(totals, "rank", ["race_year"],
                            [F.col("total_points").desc_nulls_last(), F.col("wins").desc()])


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Points, wins and season rank per season, driver and team."""
    return _standings(race_results_df, ["driver_name", "driver_nationality", "team"])


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """Points, wins and season rank per season and team."""
    return _standings(race_results_df, ["team"])


def calculated_race_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                            constructors: DataFrame) -> DataFrame:
    """Top-ten finishes scored on one scale: 11 - position (1st scores 10, 10th scores 1)."""
    top_ten = results.filter(F.col("position").between(1, 10)).select(
        "race_id", "driver_id", "constructor_id", "position", "points")
    return (top_ten
            .join(races.select("race_id", "race_year"), "race_id")
            .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
            .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
            .select("race_year", "team_name", "driver_name", "position", "points",
                    (F.lit(11) - F.col("position")).cast("int").alias("calculated_points")))


def scored_finishes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Era-neutral scores of all current top-ten finishes, as a DataFrame (not stored)."""
    dims = Dimensions(spark, source_dir)
    results = current_table(spark, source_dir, "results", SCORED_RESULT_COLUMNS)
    return calculated_race_results(results, dims.races, dims.drivers, dims.constructors)


def store_managed(df: DataFrame, database: str, name: str) -> str:
    """Fully refresh a managed catalog table ``database.name``; returns its qualified name."""
    table = f"{database}.{name}"
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return table


def calculated_race_results_job(spark: SparkSession, source_dir: str, database: str = "pitwall_presentation") -> DataFrame:
    """Era-neutral scores, overwriting the managed table ``database``.calculated_race_results on every run."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{new_work_dir(spark, 'presentation-db')}'")
    return spark.table(store_managed(scored_finishes_job(spark, source_dir), database, "calculated_race_results"))


def driver_standings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver standings per season, driver and team from the full race results (not stored)."""
    return driver_standings(race_results_job(spark, source_dir))


def constructor_standings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team standings per season from the full race results (not stored)."""
    return constructor_standings(race_results_job(spark, source_dir))


# Reference SQL over the delivered tables (see ``sql_common``).
CALCULATED_RACE_RESULTS_SQL = SCORED_SQL_PREFIX + "SELECT * FROM scored"

_STANDINGS_SQL = (
    "SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank "
    "FROM (SELECT race_year, {keys}, sum(points) AS total_points, count(*) FILTER (WHERE position = 1) AS wins "
    "FROM race_results GROUP BY race_year, {keys})"
)
DRIVER_STANDINGS_SQL = RACE_RESULTS_SQL_PREFIX + _STANDINGS_SQL.format(
    keys="driver_name, driver_nationality, team")
CONSTRUCTOR_STANDINGS_SQL = RACE_RESULTS_SQL_PREFIX + _STANDINGS_SQL.format(keys="team")


# ---------------------------------------------------------------------------
# Stored presentation tables
# ---------------------------------------------------------------------------

def presentation_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/presentation/{name}"


def store_race_results(race_results_df: DataFrame, warehouse: str) -> None:
    """Replace the whole stored race_results table, in race-id range folders."""
    replace_table(race_results_df.withColumn("race_bucket", race_bucket()),
                  presentation_path(warehouse, "race_results"), "race_bucket")


def read_race_results(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_stored(spark, presentation_path(warehouse, "race_results")).select(RACE_RESULTS_COLUMNS)


def race_results_full_job(spark: SparkSession, source_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Rebuild and store race_results from all current results; return the stored rows."""
    warehouse = new_work_dir(spark, "race-results")
    store_race_results(race_results_job(spark, source_dir, clock), warehouse)
    return read_race_results(spark, warehouse)


def _snapshot_for_delivery(fact_dates: DataFrame, snapshot_dates: DataFrame, name: str) -> DataFrame:
    """For each fact delivery date, the latest snapshot date on or before it.

    Both inputs are delivery calendars (one row per date), so the ordered window
    runs over a few hundred rows at most.
    """
    marks = (fact_dates.select("file_date", F.lit(None).cast("string").alias("snap"), F.lit(1).alias("tie"))
             .unionByName(snapshot_dates.select("file_date", F.col("file_date").alias("snap"), F.lit(0).alias("tie"))))
    window = Window.orderBy("file_date", "tie").rowsBetween(Window.unboundedPreceding, 0)
    return (marks.withColumn(f"{name}_snapshot", F.last("snap", ignorenulls=True).over(window))
            .filter(F.col("tie") == 1).select("file_date", f"{name}_snapshot"))


def _run_rows(spark: SparkSession, source_dir: str, first: str | None, last: str) -> DataFrame:
    """Deduped results of deliveries ``first``..``last`` joined to the dimension snapshots of their date."""
    delivered = read_feed(spark, source_dir, "results")
    rows = delivered.filter(F.col("file_date") <= F.lit(last))
    if first is not None:
        rows = rows.filter(F.col("file_date") >= F.lit(first))
    accepted = rows.filter(all_not_null(FEEDS["results"].id_columns))
    facts = dedupe_delivery("results", accepted.select(
        [F.col(c).alias(FEEDS["results"].renames.get(c, c)) for c in accepted.columns if c != "statusId"]))
    # The delivery calendar, read from the file_date column alone.
    calendar = rows.select("file_date").distinct()
    dates = calendar
    for name in ("races", "circuits", "drivers", "constructors"):
        dim_dates = read_feed(spark, source_dir, name).select("file_date").distinct()
        dates = dates.join(_snapshot_for_delivery(calendar, dim_dates, name), "file_date")

    races_all = _dated("races", read_feed(spark, source_dir, "races"))
    circuits_all = _dated("circuits", read_feed(spark, source_dir, "circuits"))
    drivers_all = _dated("drivers", read_feed(spark, source_dir, "drivers"))
    teams_all = _dated("constructors", read_feed(spark, source_dir, "constructors"))
    # ``dates`` is the delivery calendar, one row per delivery: safe to broadcast.
    joined = (facts.join(F.broadcast(dates), "file_date")
              .join(races_all.select("race_id", "races_snapshot", "race_year", F.col("name").alias("race_name"),
                                     F.col("race_timestamp").alias("race_date"), "circuit_id"),
                    ["race_id", "races_snapshot"])
              .join(circuits_all.select("circuit_id", "circuits_snapshot",
                                        F.col("location").alias("circuit_location")),
                    ["circuit_id", "circuits_snapshot"])
              .join(drivers_all.select("driver_id", "drivers_snapshot", F.col("name").alias("driver_name"),
                                       F.col("number").alias("driver_number"),
                                       F.col("nationality").alias("driver_nationality")),
                    ["driver_id", "drivers_snapshot"])
              .join(teams_all.select("constructor_id", "constructors_snapshot", F.col("name").alias("team")),
                    ["constructor_id", "constructors_snapshot"])
              .withColumn("race_time", F.col("time")))
    return joined


def race_results_runs(joined: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Upsert source of the incremental race_results runs from their joined rows (:func:`_run_rows`).

    A run for delivery E joins E's deduped results to the newest dimension
    snapshots dated on or before E, sets aside NULL driver names and keeps the
    lowest result id per race and driver name. Runs of several deliveries are
    collapsed to the row of the latest run per key, which is what upserting
    them in date order would leave.
    """
    per_run = keep_first(joined.filter(F.col("driver_name").isNotNull()), ["file_date", "race_id", "driver_name"],
                         [F.col("result_id").asc()])
    latest = keep_first(per_run, ["race_id", "driver_name"], [F.col("file_date").desc()])
    return latest.withColumn("created_date", clock_column(clock)).select(RACE_RESULTS_COLUMNS)


def _dated(name: str, delivered: DataFrame) -> DataFrame:
    """Every snapshot of a dimension, processed, one row per (snapshot date, id)."""
    feed = FEEDS[name]
    one = keep_first(delivered, ["file_date", feed.id_columns[0]], row_order(delivered))
    tag = f"{name}_snapshot"
    return process_snapshot(name, one.withColumn(tag, F.col("file_date")), extra=(tag,))


def race_results_incremental(spark: SparkSession, source_dir: str, warehouse: str, file_date: str,
                             clock: dt.datetime | None = None) -> None:
    """Run the incremental race_results load for one delivery: upsert on race and driver name.

    Rows whose driver name is NULL are kept aside in ``quarantine/race_results``.
    """
    joined = materialize(_run_rows(spark, source_dir, file_date, file_date), spark, "race-results-run")
    _set_aside_unnamed(joined, warehouse)
    source = race_results_runs(joined, clock).withColumn("race_bucket", race_bucket())
    upsert(spark, source, presentation_path(warehouse, "race_results"), ["race_id", "driver_name"], "race_bucket")


def _set_aside_unnamed(joined: DataFrame, warehouse: str) -> None:
    """Keep the runs' rows whose driver name is NULL in ``quarantine/race_results``, by delivery."""
    (joined.filter(F.col("driver_name").isNull())
     .select("result_id", "race_id", "driver_id", "constructor_id", "file_date")
     .withColumn("reason", F.lit("null_driver_name")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_date")
     .parquet(f"{warehouse.rstrip('/')}/quarantine/race_results"))


def store_race_results_before(spark: SparkSession, source_dir: str, warehouse: str, before: str,
                              clock: dt.datetime | None = None) -> None:
    """Store race_results as the incremental runs of every delivery before ``before`` leave it."""
    last = read_feed(spark, source_dir, "results").filter(F.col("file_date") < F.lit(before)) \
        .agg(F.max("file_date")).first()[0]
    if last is not None:
        joined = materialize(_run_rows(spark, source_dir, None, last), spark, "race-results-runs")
        _set_aside_unnamed(joined, warehouse)
        store_race_results(race_results_runs(joined, clock), warehouse)


def race_results_incremental_job(spark: SparkSession, source_dir: str, file_date: str = "2024-12-29",
                                 clock: dt.datetime | None = None) -> DataFrame:
    """race_results after one incremental run per delivery up to ``file_date``."""
    warehouse = new_work_dir(spark, "race-results-incremental")
    store_race_results_before(spark, source_dir, warehouse, file_date, clock)
    race_results_incremental(spark, source_dir, warehouse, file_date, clock)
    return read_race_results(spark, warehouse)


def replace_standings(standings: DataFrame, warehouse: str, name: str) -> None:
    """Replace the whole stored standings table; seasons that ``standings`` lacks go."""
    replace_table(standings, presentation_path(warehouse, name), "race_year")


def store_seasons(standings: DataFrame, warehouse: str, name: str) -> None:
    """Write standings by season; only the seasons present in ``standings`` are replaced."""
    replace_partitions(standings, presentation_path(warehouse, name), "race_year")


def read_standings(spark: SparkSession, warehouse: str, name: str, columns: list) -> DataFrame:
    return read_stored(spark, presentation_path(warehouse, name)).select(columns)


DRIVER_STANDINGS_COLUMNS = ["race_year", "driver_name", "driver_nationality", "team", "total_points", "wins", "rank"]
CONSTRUCTOR_STANDINGS_COLUMNS = ["race_year", "team", "total_points", "wins", "rank"]


def stored_driver_standings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver standings from the full race results, stored by season and read back."""
    warehouse = new_work_dir(spark, "driver-standings")
    replace_standings(driver_standings(race_results_job(spark, source_dir)), warehouse, "driver_standings")
    return read_standings(spark, warehouse, "driver_standings", DRIVER_STANDINGS_COLUMNS)


def stored_constructor_standings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team standings from the full race results, stored by season and read back."""
    warehouse = new_work_dir(spark, "constructor-standings")
    replace_standings(constructor_standings(race_results_job(spark, source_dir)), warehouse, "constructor_standings")
    return read_standings(spark, warehouse, "constructor_standings", CONSTRUCTOR_STANDINGS_COLUMNS)


def refresh_affected_seasons(spark: SparkSession, source_dir: str, warehouse: str, file_date: str,
                             clock: dt.datetime | None = None) -> list:
    """After delivery ``file_date``, recompute stored standings of the seasons it touched.

    The delivery is applied to race_results; the seasons of rows it wrote are
    recomputed over every row of those seasons and written with dynamic
    partition overwrite, so other seasons' files stay as they were. Returns the
    touched seasons.
    """
    race_results_incremental(spark, source_dir, warehouse, file_date, clock)
    base = read_race_results(spark, warehouse)
    # One value per season: bounded by the number of seasons.
    touched = [r[0] for r in base.filter(F.col("file_date") == F.lit(file_date))
               .select("race_year").distinct().collect()]
    if touched:
        seasons = base.filter(F.col("race_year").isin(touched))
        store_seasons(driver_standings(seasons), warehouse, "driver_standings")
        store_seasons(constructor_standings(seasons), warehouse, "constructor_standings")
    return touched


def latest_results_delivery(spark: SparkSession, source_dir: str) -> str:
    return read_feed(spark, source_dir, "results").agg(F.max("file_date")).first()[0]


def refresh_affected_seasons_job(spark: SparkSession, source_dir: str, file_date: str | None = None,
                                 clock: dt.datetime | None = None) -> DataFrame:
    """Driver standings of the seasons one delivery touched, recomputed in place."""
    file_date = file_date or latest_results_delivery(spark, source_dir)
    warehouse = new_work_dir(spark, "refresh-seasons")
    store_race_results_before(spark, source_dir, warehouse, file_date, clock)
    base = read_race_results(spark, warehouse)
    store_seasons(driver_standings(base), warehouse, "driver_standings")
    store_seasons(constructor_standings(base), warehouse, "constructor_standings")
    touched = refresh_affected_seasons(spark, source_dir, warehouse, file_date, clock)
    return read_standings(spark, warehouse, "driver_standings", DRIVER_STANDINGS_COLUMNS).filter(
        F.col("race_year").isin(touched))


def seasons_in_delivery(results: DataFrame, races: DataFrame, file_date) -> DataFrame:
    """Distinct seasons of a delivery's results with a known race."""
    return (results.filter((F.col("file_date") == file_date) & F.col("raceId").isNotNull())
            .select(F.col("raceId").alias("race_id"))
            .join(races.select("race_id", "race_year"), "race_id")
            .select("race_year").distinct())


def seasons_in_delivery_job(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    """Seasons whose results a delivery (the latest by default) brought."""
    results = read_feed(spark, source_dir, "results")
    date = F.lit(file_date) if file_date else results.agg(F.max("file_date")).scalar()
    races_feed = read_feed(spark, source_dir, "races")
    if file_date:
        races = latest_dimension("races", races_feed, file_date)
    else:
        races = latest_dimension("races", races_feed.filter(F.col("file_date") <= date))
    return seasons_in_delivery(results, races, date)

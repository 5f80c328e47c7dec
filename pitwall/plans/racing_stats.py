"""Racing statistics over current results, laps, pit stops and qualifying.

Every statistic is a grouped aggregation, a keyed join or a window inside a
small, naturally bounded partition (a driver's season, a race). Per-group
extremes are found by aggregating and joining back on the value rather than by
one window over a whole race or circuit, so a hot key never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_text_ms, pit_duration_ms
from pitwall.operators.dedupe import keep_first
from pitwall.operators.ranking import competition_rank
from pitwall.plans.ingest import current_table, race_dates
from pitwall.plans.sql_common import (
    DRIVER_NAME_SQL,
    current_facts_cte,
    first_per_driver_cte,
    lap_text_ms_sql,
    latest_snapshot_cte,
    pit_duration_ms_sql,
    with_ctes,
)


class Sources:
    """Current fact tables and latest dimension snapshots of a warehouse or a folder of delivered tables."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir

    def facts(self, name: str, *columns: str) -> DataFrame:
        """Current rows of a fact table: its key columns and ``columns``, or all columns when none are named."""
        return current_table(self.spark, self.source_dir, name, columns or None)

    def dimension(self, name: str) -> DataFrame:
        return current_table(self.spark, self.source_dir, name)

    def race_dates(self) -> DataFrame:
        """Latest races with the delivered race DATE."""
        return race_dates(self.spark, self.source_dir)


def _first_result_per_driver(results: DataFrame) -> DataFrame:
    """Lowest result id per race and driver."""
    return keep_first(results, ["race_id", "driver_id"], [F.col("result_id").asc()])


# ---------------------------------------------------------------------------

def season_points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running points total of each driver through each season, race by race."""
    w = Window.partitionBy("race_year", "driver_id").orderBy("race_date", "race_id", "result_id")
    return (results.select("result_id", "race_id", "driver_id", "points")
            .join(races.select("race_id", "race_year", "race_date"), "race_id")
            .select("result_id", "race_id", "driver_id", "race_year", "race_date",
                    F.row_number().over(w).alias("season_race_number"),
                    F.sum("points").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_points")))


def season_points_progression_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver's running points total through each season, race by race."""
    s = Sources(spark, source_dir)
    return season_points_progression(s.facts("results", "points"), s.race_dates())


def season_champions(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Drivers ranked first in their season by points, then wins; shared titles kept."""
    totals = (results.join(races.select("race_id", "race_year"), "race_id")
              .groupBy("race_year", "driver_id")
              .agg(F.sum("points").alias("total_points"), F.count_if(F.col("position") == 1).alias("wins")))
    ranked = competition_rank(totals, "__rank", ["race_year"], [F.col("total_points").desc(), F.col("wins").desc()])
    return (ranked.filter(F.col("__rank") == 1)
            .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id", "left")
            .select("race_year", "driver_id", "driver_name", "total_points", "wins"))


def season_champions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each season's champions by points, then wins, ties kept."""
    s = Sources(spark, source_dir)
    return season_champions(s.facts("results", "points", "position"), s.dimension("races"), s.dimension("drivers"))


def circuit_winners(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame) -> DataFrame:
    """Wins per circuit and driver, with the driver's rank among that circuit's winners."""
    wins = (results.filter(F.col("position") == 1).select("race_id", "driver_id")
            .join(races.select("race_id", "circuit_id"), "race_id")
            .join(circuits.select("circuit_id", F.col("name").alias("circuit_name")), "circuit_id")
            .groupBy("circuit_id", "circuit_name", "driver_id").agg(F.count(F.lit(1)).alias("wins")))
    ranked = competition_rank(wins, "win_rank", ["circuit_id"], [F.col("wins").desc()])
    return (ranked.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id", "left")
            .select("circuit_id", "circuit_name", "driver_id", "driver_name", "wins", "win_rank"))


def circuit_winners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins per circuit and driver with each driver's rank among the circuit's winners."""
    s = Sources(spark, source_dir)
    return circuit_winners(s.facts("results", "position"), s.dimension("races"), s.dimension("circuits"), s.dimension("drivers"))


def driver_circuit_performance(results: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, points, mean finishing order and best classified finish per driver and track."""
    return (results.join(races.select("race_id", "circuit_id"), "race_id")
            .groupBy("driver_id", "circuit_id")
            .agg(F.count(F.lit(1)).alias("starts"), F.sum("points").alias("total_points"),
                 F.avg("position_order").alias("avg_finish_order"), F.min("position").alias("best_position")))


def driver_circuit_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starts, points, mean finishing order and best finish per driver and circuit."""
    s = Sources(spark, source_dir)
    return driver_circuit_performance(s.facts("results", "points", "position_order", "position"), s.dimension("races"))


def pit_stop_summary(pit_stops: DataFrame, results: DataFrame) -> DataFrame:
    """Stops per race and team with mean and fastest duration read from the duration text."""
    teams = _first_result_per_driver(results).select("race_id", "driver_id", "constructor_id")
    return (pit_stops.select("race_id", "driver_id", pit_duration_ms("duration").alias("ms"))
            .join(teams, ["race_id", "driver_id"])
            .groupBy("race_id", "constructor_id")
            .agg(F.count(F.lit(1)).alias("stops"), F.avg("ms").alias("avg_stop_ms"),
                 F.min("ms").alias("fastest_stop_ms")))


def pit_stop_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pit stops per race and team with mean and fastest durations."""
    s = Sources(spark, source_dir)
    return pit_stop_summary(s.facts("pit_stops", "duration"), s.facts("results", "constructor_id"))


def pit_strategy_outcome(results: DataFrame, pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Outcomes by number of stops made, per season, over races with any pit stop."""
    stops = pit_stops.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("stop_count"))
    timed_races = pit_stops.select("race_id").distinct()
    entries = (results.join(timed_races, "race_id", "left_semi")
               .join(races.select("race_id", "race_year"), "race_id")
               .join(stops, ["race_id", "driver_id"], "left")
               .withColumn("stop_count", F.coalesce(F.col("stop_count"), F.lit(0)).cast("int")))
    return entries.groupBy("race_year", "stop_count").agg(
        F.count(F.lit(1)).alias("entries"), F.avg("points").alias("avg_points"),
        F.avg(F.when(F.col("grid") > 0, F.col("grid") - F.col("position_order"))).alias("avg_positions_gained"),
        F.avg(F.col("position").isNotNull().cast("double")).alias("finish_rate"))


def pit_strategy_outcome_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race outcomes by number of pit stops, per season, over races with pit stops."""
    s = Sources(spark, source_dir)
    return pit_strategy_outcome(s.facts("results", "points", "grid", "position_order", "position"), s.facts("pit_stops", "stop"), s.dimension("races"))


def fastest_laps_per_race(laps: DataFrame) -> DataFrame:
    """Every lap equal to its race's best time (ties kept)."""
    timed = laps.filter(F.col("milliseconds").isNotNull())
    best = timed.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return timed.join(best, ["race_id", "milliseconds"]).select("race_id", "driver_id", "lap", "milliseconds", "time")


def fastest_laps_per_race_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lap equal to its race's fastest lap time."""
    return fastest_laps_per_race(Sources(spark, source_dir).facts("lap_times", "milliseconds", "time"))


def race_position_changes(laps: DataFrame) -> DataFrame:
    """Running position after each driver's first and last lap, and places gained."""
    return (laps.groupBy("race_id", "driver_id")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                 F.count(F.lit(1)).alias("laps_completed"),
                 F.min_by("position", "lap").alias("start_position"),
                 F.max_by("position", "lap").alias("final_position"))
            .withColumn("places_gained", F.col("start_position") - F.col("final_position")))


def race_position_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race and driver: first and last lap, positions on them and places gained."""
    return race_position_changes(Sources(spark, source_dir).facts("lap_times", "position"))


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Session times in milliseconds, each driver's best and the gap to the race's pole time."""
    timed = qualifying.select("qualify_id", "race_id", "driver_id", lap_text_ms("q1").alias("q1_ms"),
                              lap_text_ms("q2").alias("q2_ms"), lap_text_ms("q3").alias("q3_ms"))
    best = F.least("q1_ms", "q2_ms", "q3_ms")
    timed = timed.withColumn("best_ms", best).withColumn(
        "best_session", F.when(F.col("q3_ms") == F.col("best_ms"), "Q3")
        .when(F.col("q2_ms") == F.col("best_ms"), "Q2").when(F.col("q1_ms") == F.col("best_ms"), "Q1"))
    pole = timed.groupBy("race_id").agg(F.min("best_ms").alias("__pole"))
    return (timed.join(pole, "race_id")
            .withColumn("gap_to_pole_ms", (F.col("best_ms") - F.col("__pole")).cast("int"))
            .select("qualify_id", "race_id", "driver_id", "q1_ms", "q2_ms", "q3_ms", "best_ms", "best_session",
                    "gap_to_pole_ms"))


def qualifying_best_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying times in milliseconds, each driver's best session and gap to pole."""
    return qualifying_best_times(Sources(spark, source_dir).facts("qualifying", "driver_id", "q1", "q2", "q3"))


def qualifying_vs_finish(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Per driver: qualifying position against finishing order over races with both."""
    quali = keep_first(qualifying, ["race_id", "driver_id"], [F.col("qualify_id").asc()]).filter(
        F.col("position").isNotNull()).select("race_id", "driver_id", F.col("position").alias("q_pos"))
    race = _first_result_per_driver(results).select("race_id", "driver_id", "position_order", "position")
    return (race.join(quali, ["race_id", "driver_id"]).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("races"), F.avg("q_pos").alias("avg_qualifying_position"),
        F.avg("position_order").alias("avg_finish_order"),
        F.avg(F.col("q_pos") - F.col("position_order")).alias("avg_places_gained"),
        F.count_if(F.col("q_pos") == 1).alias("poles"),
        F.count_if((F.col("q_pos") == 1) & (F.col("position") == 1)).alias("wins_from_pole")))


def qualifying_vs_finish_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver: qualifying position against finishing order over races with both."""
    s = Sources(spark, source_dir)
    return qualifying_vs_finish(s.facts("results", "position_order", "position"), s.facts("qualifying", "driver_id", "position"))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """For each season, team and pair of its drivers: shared races and who finished ahead.

    The pairs are formed within one team in one race, a group bounded by the
    size of a race's field.
    """
    entries = (_first_result_per_driver(results).select("race_id", "driver_id", "constructor_id", "position_order")
               .join(races.select("race_id", "race_year"), "race_id"))
    a = entries.alias("a")
    b = entries.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                       F.col("position_order").alias("order_b"))
    pairs = (a.join(b, ["race_id", "constructor_id"])
             .filter(F.col("driver_id") < F.col("driver_b")))
    return pairs.groupBy("race_year", "constructor_id", F.col("driver_id").alias("driver_a"), "driver_b").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(F.col("position_order") < F.col("order_b")).alias("a_ahead"),
        F.count_if(F.col("order_b") < F.col("position_order")).alias("b_ahead"))


def teammate_head_to_head_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season, team and pair of its drivers: shared races and who finished ahead."""
    s = Sources(spark, source_dir)
    return teammate_head_to_head(s.facts("results", "constructor_id", "position_order"), s.dimension("races"))


def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """One career line per driver."""
    careers = (results.join(races.select("race_id", "race_year"), "race_id").groupBy("driver_id").agg(
        F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"),
        F.count(F.lit(1)).alias("starts"), F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"), F.sum("points").alias("total_points"),
        F.min("position").alias("best_position"), F.count_distinct("constructor_id").alias("teams")))
    return (careers.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id", "left")
            .select("driver_id", "driver_name", "first_season", "last_season", "starts", "wins", "podiums",
                    "total_points", "best_position", "teams"))


def driver_career_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One career line per driver: seasons, starts, wins, podiums, points, best finish, teams."""
    s = Sources(spark, source_dir)
    return driver_career_summary(s.facts("results", "position", "points", "constructor_id"), s.dimension("races"), s.dimension("drivers"))


def race_lap_time_stats(laps: DataFrame) -> DataFrame:
    """Timed laps per race with mean, exact median, fastest and slowest times."""
    return (laps.filter(F.col("milliseconds").isNotNull()).groupBy("race_id").agg(
        F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"),
        F.median("milliseconds").cast("double").alias("median_ms"),
        F.min("milliseconds").alias("min_ms"), F.max("milliseconds").alias("max_ms")))


def race_lap_time_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race: timed laps, mean, exact median, fastest and slowest lap."""
    return race_lap_time_stats(Sources(spark, source_dir).facts("lap_times", "milliseconds"))


def finish_status_trends(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, the share of cars on the lead lap, laps down and not classified."""
    outcome = (F.when(F.col("position").isNull(), "not_classified")
               .when(F.col("milliseconds").isNotNull(), "lead_lap").otherwise("laps_down"))
    counts = (results.join(races.select("race_id", "race_year"), "race_id")
              .groupBy("race_year", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("entries")))
    season = Window.partitionBy("race_year")
    return counts.withColumn("share", F.col("entries") / F.sum("entries").over(season))


def finish_status_trends_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season, shares of cars on the lead lap, laps down and not classified."""
    s = Sources(spark, source_dir)
    return finish_status_trends(s.facts("results", "position", "milliseconds"), s.dimension("races"))


def constructor_points_share(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Each team's share of a season's points and its rank by points."""
    points = (results.join(races.select("race_id", "race_year"), "race_id")
              .groupBy("race_year", "constructor_id").agg(F.sum("points").alias("points")))
    season = Window.partitionBy("race_year")
    shared = (points.withColumn("season_points", F.sum("points").over(season))
              .withColumn("share", F.when(F.col("season_points") != 0, F.col("points") / F.col("season_points"))))
    ranked = competition_rank(shared, "share_rank", ["race_year"], [F.col("points").desc()])
    return (ranked.join(constructors.select("constructor_id", F.col("name").alias("team")), "constructor_id", "left")
            .select("race_year", "constructor_id", "team", "points", "season_points", "share", "share_rank"))


def constructor_points_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's share of its season's points, with its rank by points."""
    s = Sources(spark, source_dir)
    return constructor_points_share(s.facts("results", "constructor_id", "points"), s.dimension("races"), s.dimension("constructors"))


# ---------------------------------------------------------------------------
# Reference SQL over the delivered tables (see ``sql_common``).
# ---------------------------------------------------------------------------

def _prefix(*extra: str, **columns: tuple) -> str:
    """The current tables; ``columns`` names those of each fact table that the query uses beside its keys."""
    base = [current_facts_cte(n, columns=columns.get(n, ())) for n in ("results", "pit_stops", "lap_times", "qualifying")]
    base += [latest_snapshot_cte(n) for n in ("races", "drivers", "circuits", "constructors")]
    return with_ctes(*base, *extra)


SEASON_POINTS_PROGRESSION_SQL = _prefix(results=("points",)) + (
    "SELECT f.resultId AS result_id, f.raceId AS race_id, f.driverId AS driver_id, r.year AS race_year, "
    "r.date AS race_date, CAST(row_number() OVER w AS INTEGER) AS season_race_number, "
    "sum(f.points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points "
    "FROM current_results f JOIN latest_races r ON f.raceId = r.raceId "
    "WINDOW w AS (PARTITION BY r.year, f.driverId ORDER BY r.date, f.raceId, f.resultId)")

SEASON_CHAMPIONS_SQL = _prefix(
    "t AS (SELECT r.year AS race_year, f.driverId AS driver_id, sum(f.points) AS total_points, "
    "count(*) FILTER (WHERE f.position = 1) AS wins FROM current_results f JOIN latest_races r "
    "ON f.raceId = r.raceId GROUP BY 1, 2)",
    results=("points", "position")) + (
    f"SELECT t.race_year, t.driver_id, {DRIVER_NAME_SQL} AS driver_name, total_points, wins FROM "
    "(SELECT *, rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS rk FROM t) t "
    "LEFT JOIN latest_drivers d ON t.driver_id = d.driverId WHERE rk = 1")

CIRCUIT_WINNERS_SQL = _prefix(
    "w AS (SELECT r.circuitId AS circuit_id, c.name AS circuit_name, f.driverId AS driver_id, count(*) AS wins "
    "FROM current_results f JOIN latest_races r ON f.raceId = r.raceId JOIN latest_circuits c "
    "ON r.circuitId = c.circuitId WHERE f.position = 1 GROUP BY 1, 2, 3)",
    results=("position",)) + (
    f"SELECT circuit_id, circuit_name, driver_id, {DRIVER_NAME_SQL} AS driver_name, wins, "
    "CAST(rank() OVER (PARTITION BY circuit_id ORDER BY wins DESC) AS INTEGER) AS win_rank "
    "FROM w LEFT JOIN latest_drivers d ON w.driver_id = d.driverId")

DRIVER_CIRCUIT_PERFORMANCE_SQL = _prefix(results=("points", "position_order", "position")) + (
    "SELECT f.driverId AS driver_id, r.circuitId AS circuit_id, count(*) AS starts, sum(f.points) AS total_points, "
    "avg(f.positionOrder) AS avg_finish_order, min(f.position) AS best_position "
    "FROM current_results f JOIN latest_races r ON f.raceId = r.raceId GROUP BY 1, 2")

PIT_STOP_SUMMARY_SQL = _prefix(first_per_driver_cte("teams", "current_results", "resultId"),
    pit_stops=("duration",), results=("constructor_id",)) + (
    "SELECT p.raceId AS race_id, t.constructorId AS constructor_id, count(*) AS stops, avg(ms) AS avg_stop_ms, "
    f"min(ms) AS fastest_stop_ms FROM (SELECT *, {pit_duration_ms_sql('duration')} AS ms FROM current_pit_stops) p "
    "JOIN teams t ON p.raceId = t.raceId AND p.driverId = t.driverId GROUP BY 1, 2")

PIT_STRATEGY_OUTCOME_SQL = _prefix(
    "stops AS (SELECT raceId, driverId, count(*) AS stop_count FROM current_pit_stops GROUP BY 1, 2)",
    results=("points", "grid", "position_order", "position")) + (
    "SELECT r.year AS race_year, CAST(coalesce(s.stop_count, 0) AS INTEGER) AS stop_count, count(*) AS entries, "
    "avg(f.points) AS avg_points, avg(CASE WHEN f.grid > 0 THEN f.grid - f.positionOrder END) AS avg_positions_gained, "
    "avg(CASE WHEN f.position IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS finish_rate "
    "FROM current_results f JOIN latest_races r ON f.raceId = r.raceId LEFT JOIN stops s "
    "ON f.raceId = s.raceId AND f.driverId = s.driverId "
    "WHERE f.raceId IN (SELECT raceId FROM current_pit_stops) GROUP BY 1, 2")

FASTEST_LAPS_PER_RACE_SQL = _prefix(lap_times=("milliseconds", "time")) + (
    "SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds, l.time FROM current_lap_times l "
    "JOIN (SELECT raceId, min(milliseconds) AS m FROM current_lap_times WHERE milliseconds IS NOT NULL GROUP BY 1) b "
    "ON l.raceId = b.raceId AND l.milliseconds = b.m")

RACE_POSITION_CHANGES_SQL = _prefix(lap_times=("position",)) + (
    "SELECT raceId AS race_id, driverId AS driver_id, min(lap) AS first_lap, max(lap) AS last_lap, "
    "count(*) AS laps_completed, arg_min_null(position, lap) AS start_position, "
    "arg_max_null(position, lap) AS final_position, "
    "arg_min_null(position, lap) - arg_max_null(position, lap) AS places_gained FROM current_lap_times GROUP BY 1, 2")

QUALIFYING_BEST_TIMES_SQL = _prefix(
    f"t AS (SELECT qualifyId, raceId, driverId, {lap_text_ms_sql('q1')} AS q1_ms, {lap_text_ms_sql('q2')} AS q2_ms, "
    f"{lap_text_ms_sql('q3')} AS q3_ms FROM current_qualifying)",
    "b AS (SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM t)",
    qualifying=("driver_id", "q1", "q2", "q3")) + (
    "SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, q1_ms, q2_ms, q3_ms, best_ms, "
    "CASE WHEN q3_ms = best_ms THEN 'Q3' WHEN q2_ms = best_ms THEN 'Q2' WHEN q1_ms = best_ms THEN 'Q1' END "
    "AS best_session, CAST(best_ms - min(best_ms) OVER (PARTITION BY raceId) AS INTEGER) AS gap_to_pole_ms FROM b")

QUALIFYING_VS_FINISH_SQL = _prefix(
    first_per_driver_cte("q0", "current_qualifying", "qualifyId"),
    "q AS (SELECT raceId, driverId, position AS q_pos FROM q0 WHERE position IS NOT NULL)",
    first_per_driver_cte("f", "current_results", "resultId"),
    results=("position_order", "position"), qualifying=("driver_id", "position")) + (
    "SELECT f.driverId AS driver_id, count(*) AS races, avg(q_pos) AS avg_qualifying_position, "
    "avg(positionOrder) AS avg_finish_order, avg(q_pos - positionOrder) AS avg_places_gained, "
    "count(*) FILTER (WHERE q_pos = 1) AS poles, count(*) FILTER (WHERE q_pos = 1 AND position = 1) AS wins_from_pole "
    "FROM f JOIN q ON f.raceId = q.raceId AND f.driverId = q.driverId GROUP BY 1")

TEAMMATE_HEAD_TO_HEAD_SQL = _prefix(
    first_per_driver_cte("f1", "current_results", "resultId"),
    "e AS (SELECT f1.raceId, f1.driverId, f1.constructorId, f1.positionOrder, r.year FROM f1 JOIN latest_races r "
    "ON f1.raceId = r.raceId)",
    results=("constructor_id", "position_order")) + (
    "SELECT a.year AS race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b, "
    "count(*) AS races_together, count(*) FILTER (WHERE a.positionOrder < b.positionOrder) AS a_ahead, "
    "count(*) FILTER (WHERE b.positionOrder < a.positionOrder) AS b_ahead FROM e a JOIN e b "
    "ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId GROUP BY 1, 2, 3, 4")

DRIVER_CAREER_SUMMARY_SQL = _prefix(
    "c AS (SELECT f.driverId AS driver_id, min(r.year) AS first_season, max(r.year) AS last_season, "
    "count(*) AS starts, count(*) FILTER (WHERE f.position = 1) AS wins, "
    "count(*) FILTER (WHERE f.position BETWEEN 1 AND 3) AS podiums, sum(f.points) AS total_points, "
    "min(f.position) AS best_position, count(DISTINCT f.constructorId) AS teams "
    "FROM current_results f JOIN latest_races r ON f.raceId = r.raceId GROUP BY 1)",
    results=("position", "points", "constructor_id")) + (
    f"SELECT c.driver_id, {DRIVER_NAME_SQL} AS driver_name, first_season, last_season, starts, wins, podiums, "
    "total_points, best_position, teams FROM c LEFT JOIN latest_drivers d ON c.driver_id = d.driverId")

RACE_LAP_TIME_STATS_SQL = _prefix(lap_times=("milliseconds",)) + (
    "SELECT raceId AS race_id, count(*) AS laps, avg(milliseconds) AS mean_ms, "
    "quantile_cont(CAST(milliseconds AS DOUBLE), 0.5) AS median_ms, min(milliseconds) AS min_ms, "
    "max(milliseconds) AS max_ms FROM current_lap_times WHERE milliseconds IS NOT NULL GROUP BY 1")

FINISH_STATUS_TRENDS_SQL = _prefix(
    "o AS (SELECT r.year AS race_year, CASE WHEN f.position IS NULL THEN 'not_classified' "
    "WHEN f.milliseconds IS NOT NULL THEN 'lead_lap' ELSE 'laps_down' END AS outcome "
    "FROM current_results f JOIN latest_races r ON f.raceId = r.raceId)",
    results=("position", "milliseconds")) + (
    "SELECT race_year, outcome, count(*) AS entries, "
    "count(*) / sum(count(*)) OVER (PARTITION BY race_year) AS share FROM o GROUP BY 1, 2")

CONSTRUCTOR_POINTS_SHARE_SQL = _prefix(
    "p AS (SELECT r.year AS race_year, f.constructorId AS constructor_id, sum(f.points) AS points "
    "FROM current_results f JOIN latest_races r ON f.raceId = r.raceId GROUP BY 1, 2)",
    results=("constructor_id", "points")) + (
    "SELECT race_year, constructor_id, c.name AS team, points, sum(points) OVER (PARTITION BY race_year) "
    "AS season_points, CASE WHEN sum(points) OVER (PARTITION BY race_year) <> 0 THEN points / "
    "sum(points) OVER (PARTITION BY race_year) END AS share, "
    "CAST(rank() OVER (PARTITION BY race_year ORDER BY points DESC) AS INTEGER) AS share_rank "
    "FROM p LEFT JOIN latest_constructors c ON p.constructor_id = c.constructorId")


# ---------------------------------------------------------------------------
# Further analyses of the same tables
# ---------------------------------------------------------------------------

def driver_lap_consistency(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Spread of each driver's clean-lap times in each race.

    Clean laps are timed laps other than the first lap, a lap on which the
    driver stopped and the lap after it. ``cv`` is the standard deviation over
    the mean; NULL below two clean laps.
    """
    stop_laps = pit_stops.select("race_id", "driver_id", "lap").union(
        pit_stops.select("race_id", "driver_id", (F.col("lap") + 1).alias("lap"))).distinct()
    clean = (laps.filter(F.col("milliseconds").isNotNull() & (F.col("lap") > 1))
             .join(stop_laps, ["race_id", "driver_id", "lap"], "left_anti"))
    return (clean.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("clean_laps"), F.avg("milliseconds").alias("mean_ms"),
                 F.stddev_samp("milliseconds").alias("stddev_ms"))
            .withColumn("cv", F.col("stddev_ms") / F.col("mean_ms")))


def driver_lap_consistency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of each driver's clean-lap times in each race."""
    s = Sources(spark, source_dir)
    return driver_lap_consistency(s.facts("lap_times", "milliseconds"), s.facts("pit_stops", "lap"))


def grid_to_finish_by_era(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per decade and grid slot: entries, mean finishing order, places gained and finish rate."""
    return (results.filter(F.col("grid") > 0)
            .join(races.select("race_id", "race_year"), "race_id")
            .groupBy((F.floor(F.col("race_year") / 10) * 10).cast("int").alias("decade"), "grid")
            .agg(F.count(F.lit(1)).alias("entries"), F.avg("position_order").alias("avg_finish_order"),
                 F.avg(F.col("grid") - F.col("position_order")).alias("avg_places_gained"),
                 F.avg(F.col("position").isNotNull().cast("double")).alias("finish_rate")))


def grid_to_finish_by_era_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per decade and grid slot: entries, finishing order, places gained and finish rate."""
    s = Sources(spark, source_dir)
    return grid_to_finish_by_era(s.facts("results", "grid", "position_order", "position"), s.dimension("races"))


def constructor_reliability(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Per season and team: entries, cars not classified and the classified share."""
    per_team = (results.join(races.select("race_id", "race_year"), "race_id")
                .groupBy("race_year", "constructor_id")
                .agg(F.count(F.lit(1)).alias("entries"),
                     F.count_if(F.col("position").isNull()).alias("not_classified")))
    return (per_team.withColumn("classified_share", 1 - F.col("not_classified") / F.col("entries"))
            .join(constructors.select("constructor_id", F.col("name").alias("team")), "constructor_id", "left")
            .select("race_year", "constructor_id", "team", "entries", "not_classified", "classified_share"))


def constructor_reliability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season and team: entries, cars not classified and the classified share."""
    s = Sources(spark, source_dir)
    return constructor_reliability(s.facts("results", "constructor_id", "position"), s.dimension("races"), s.dimension("constructors"))


def pit_stop_time_by_circuit(pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit and season: stops with a readable duration, their exact median and fastest time."""
    timed = (pit_stops.select("race_id", pit_duration_ms("duration").alias("ms")).filter(F.col("ms").isNotNull())
             .join(races.select("race_id", "race_year", "circuit_id"), "race_id"))
    return timed.groupBy("circuit_id", "race_year").agg(
        F.count(F.lit(1)).alias("stops"), F.median("ms").cast("double").alias("median_stop_ms"),
        F.min("ms").alias("fastest_stop_ms"))


def pit_stop_time_by_circuit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per circuit and season: timed pit stops, their exact median and fastest duration."""
    s = Sources(spark, source_dir)
    return pit_stop_time_by_circuit(s.facts("pit_stops", "duration"), s.dimension("races"))


DRIVER_LAP_CONSISTENCY_SQL = _prefix(
    "stop_laps AS (SELECT raceId, driverId, lap FROM current_pit_stops UNION "
    "SELECT raceId, driverId, lap + 1 FROM current_pit_stops)",
    lap_times=("milliseconds",), pit_stops=("lap",)) + (
    "SELECT l.raceId AS race_id, l.driverId AS driver_id, count(*) AS clean_laps, avg(l.milliseconds) AS mean_ms, "
    "stddev_samp(l.milliseconds) AS stddev_ms, stddev_samp(l.milliseconds) / avg(l.milliseconds) AS cv "
    "FROM current_lap_times l WHERE l.milliseconds IS NOT NULL AND l.lap > 1 AND NOT EXISTS "
    "(SELECT 1 FROM stop_laps s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap = l.lap) "
    "GROUP BY 1, 2")

GRID_TO_FINISH_BY_ERA_SQL = _prefix(results=("grid", "position_order", "position")) + (
    "SELECT CAST(floor(r.year / 10) * 10 AS INTEGER) AS decade, f.grid, count(*) AS entries, "
    "avg(f.positionOrder) AS avg_finish_order, avg(f.grid - f.positionOrder) AS avg_places_gained, "
    "avg(CASE WHEN f.position IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS finish_rate "
    "FROM current_results f JOIN latest_races r ON f.raceId = r.raceId WHERE f.grid > 0 GROUP BY 1, 2")

CONSTRUCTOR_RELIABILITY_SQL = _prefix(
    "t AS (SELECT r.year AS race_year, f.constructorId AS constructor_id, count(*) AS entries, "
    "count(*) FILTER (WHERE f.position IS NULL) AS not_classified FROM current_results f "
    "JOIN latest_races r ON f.raceId = r.raceId GROUP BY 1, 2)",
    results=("constructor_id", "position")) + (
    "SELECT race_year, constructor_id, c.name AS team, entries, not_classified, "
    "1 - not_classified / entries AS classified_share FROM t "
    "LEFT JOIN latest_constructors c ON t.constructor_id = c.constructorId")

PIT_STOP_TIME_BY_CIRCUIT_SQL = _prefix(pit_stops=("duration",)) + (
    "SELECT r.circuitId AS circuit_id, r.year AS race_year, count(*) AS stops, "
    "quantile_cont(CAST(ms AS DOUBLE), 0.5) AS median_stop_ms, min(ms) AS fastest_stop_ms "
    f"FROM (SELECT raceId, {pit_duration_ms_sql('duration')} AS ms FROM current_pit_stops) p "
    "JOIN latest_races r ON p.raceId = r.raceId WHERE ms IS NOT NULL GROUP BY 1, 2")

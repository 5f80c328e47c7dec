"""How races are won on the road: undercuts through the pits, passes on the track, and pace lost over a stint.

All three start from current lap times and pit stops. A driver's stop laps are the distinct known laps of their stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.ingest import current_table, race_dates
from pitwall.plans.sql_common import current_facts_cte, latest_snapshot_cte, with_ctes

#: A rival answers a stop within so many laps, or the stop was no undercut.
ANSWER_LAPS = 3
#: Laps slower than this percentage of a driver's fastest are left out of their pace.
PACE_PERCENT = 107


def stop_laps(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.filter(F.col("lap").isNotNull()).select("race_id", "driver_id", "lap").distinct()


def undercut_outcomes(laps: DataFrame, pit_stops: DataFrame, races: DataFrame, answer_laps: int = ANSWER_LAPS) -> DataFrame:
    """Per circuit: stops made before the car directly ahead stopped, and how many gained its place.

    The car ahead answers with its first stop from that lap on, one to ``answer_laps`` laps later; places are
    compared a lap after its stop. Attempts without both places then are dropped.
    """
    stops = stop_laps(pit_stops)
    places = laps.filter(F.col("position").isNotNull()).select("race_id", "driver_id", "lap", "position")
    place = lambda driver, lap, name: places.select(
        "race_id", F.col("driver_id").alias(driver), F.col("lap").alias(lap), F.col("position").alias(name))
    before = stops.withColumnRenamed("driver_id", "chaser").withColumnRenamed("lap", "stop").withColumn("lap", F.col("stop") - 1)
    ahead = (before.join(place("chaser", "lap", "behind"), ["race_id", "chaser", "lap"]).withColumn("position", F.col("behind") - 1)
             .join(places.withColumnRenamed("driver_id", "rival"), ["race_id", "lap", "position"]))
    # A driver stops a few times a race, so each pair meets a few rows.
    answers = (ahead.join(stops.select("race_id", F.col("driver_id").alias("rival"), F.col("lap").alias("answer")), ["race_id", "rival"])
               .filter(F.col("answer") >= F.col("stop")).groupBy("race_id", "chaser", "rival", "stop").agg(F.min("answer").alias("answer"))
               .filter((F.col("answer") > F.col("stop")) & (F.col("answer") <= F.col("stop") + answer_laps))
               .withColumn("after", F.col("answer") + 1))
    outcomes = (answers.join(place("chaser", "after", "chaser_place"), ["race_id", "chaser", "after"])
                .join(place("rival", "after", "rival_place"), ["race_id", "rival", "after"])
                .join(races.filter(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id"), "race_id"))
    return (outcomes.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("attempts"),
                                               F.count_if(F.col("chaser_place") < F.col("rival_place")).alias("successes"))
            .withColumn("success_share", F.col("successes") / F.col("attempts")))


def overtakes_by_circuit(laps: DataFrame, pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and circuit: timed races with stops, and the passes between laps that no pit stop explains.

    A pass is a pair of drivers whose order changed from one lap to the next. Drivers who stopped on either lap are
    left out. Each lap's field is one array, ordered by the places before; its inversions are counted in place.
    """
    by_driver = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    moves = (laps.select("race_id", "driver_id", "lap", "position")
             .withColumns({"before": F.lag("position").over(by_driver), "lap_before": F.lag("lap").over(by_driver)})
             .filter((F.col("lap_before") == F.col("lap") - 1) & F.col("before").isNotNull() & F.col("position").isNotNull()))
    pitting = stop_laps(pit_stops).select("race_id", "driver_id", F.explode(F.array("lap", F.col("lap") + 1)).alias("lap"))
    field = (moves.join(pitting, ["race_id", "driver_id", "lap"], "left_anti")
             .groupBy("race_id", "lap").agg(F.collect_list(F.struct("before", "position")).alias("cars")))
    passed_by = lambda car: F.size(F.filter("cars", lambda other: (other.before > car.before) & (other.position < car.position)))
    per_race = (field.select("race_id", F.aggregate("cars", F.lit(0), lambda total, car: total + passed_by(car)).alias("passes"))
                .groupBy("race_id").agg(F.sum("passes").alias("passes")))
    timed = laps.select("race_id").distinct().join(pit_stops.select("race_id").distinct(), "race_id")
    return (timed.join(races.filter(F.col("circuit_id").isNotNull()).select("race_id", "race_year", "circuit_id"), "race_id")
            .join(per_race, "race_id", "left").groupBy("race_year", "circuit_id")
            .agg(F.count(F.lit(1)).alias("races"), F.coalesce(F.sum("passes"), F.lit(0)).cast("bigint").alias("overtakes"))
            .withColumn("overtakes_per_race", F.col("overtakes") / F.col("races")))


def stint_pace_loss(laps: DataFrame, pit_stops: DataFrame, pace_percent: int = PACE_PERCENT) -> DataFrame:
    """Per driver, race and stint between stops: clean laps, their mean time, and the milliseconds lost per lap.

    Clean laps are timed and not the first, a stop lap or the lap after one. Of these, laps within ``pace_percent``
    of the driver's fastest count. The loss is the slope of time over lap number, NULL for a single lap.
    """
    # One row per race with stops: its drivers' stop laps. Laps are looked up by race, the column that they are dealt by.
    stops = (pit_stops.groupBy("race_id", "driver_id").agg(F.collect_set("lap").alias("stops"))
             .groupBy("race_id").agg(F.map_from_entries(F.collect_list(F.struct("driver_id", "stops"))).alias("stops")))
    own_stops = F.coalesce(F.element_at("stops", F.col("driver_id")), F.array().cast("array<int>"))
    clean = (laps.filter(F.col("milliseconds").isNotNull() & (F.col("lap") != 1)).join(stops.hint("shuffle_hash"), "race_id")
             .withColumn("stops", own_stops)
             .filter(~F.array_contains("stops", F.col("lap")) & ~F.array_contains("stops", F.col("lap") - 1))
             .select("race_id", "driver_id", "lap", "milliseconds",
                     (1 + F.size(F.filter("stops", lambda stop: stop < F.col("lap")))).alias("stint")))
    fastest = F.min("milliseconds").over(Window.partitionBy("race_id", "driver_id"))
    return (clean.withColumn("fastest", fastest).filter(F.col("milliseconds").cast("bigint") * 100 <= F.col("fastest").cast("bigint") * pace_percent)
            .groupBy("race_id", "driver_id", "stint")
            .agg(F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"),
                 F.regr_slope("milliseconds", "lap").alias("loss_ms_per_lap")))


def _laps_and_stops(spark: SparkSession, source_dir: str, by_race: bool = False) -> tuple:
    return (current_table(spark, source_dir, "lap_times", ("position", "milliseconds"), by_race),
            current_table(spark, source_dir, "pit_stops", ("lap",), by_race))


def undercut_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undercut attempts and successes per circuit over all timed races."""
    return undercut_outcomes(*_laps_and_stops(spark, source_dir), race_dates(spark, source_dir))


def overtakes_by_circuit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passes on the track per season and circuit over all timed races."""
    return overtakes_by_circuit(*_laps_and_stops(spark, source_dir), race_dates(spark, source_dir))


def stint_pace_loss_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pace lost per lap in every stint of every timed race with stops."""
    return stint_pace_loss(*_laps_and_stops(spark, source_dir, by_race=True))


# Reference SQL over the delivered tables (see ``sql_common``), by plain pairs of drivers.
_TABLES = [current_facts_cte("lap_times", columns=("position", "milliseconds")), current_facts_cte("pit_stops", columns=("lap",)),
           "stops AS (SELECT DISTINCT raceId, driverId, lap FROM current_pit_stops WHERE lap IS NOT NULL)"]

UNDERCUT_OUTCOMES_SQL = with_ctes(*_TABLES, latest_snapshot_cte("races"), """answers AS (
  SELECT s.raceId, s.driverId AS chaser, b.driverId AS rival, s.lap AS stop,
         (SELECT min(o.lap) FROM stops o WHERE o.raceId = s.raceId AND o.driverId = b.driverId AND o.lap >= s.lap) AS answer
  FROM stops s JOIN current_lap_times a ON a.raceId = s.raceId AND a.driverId = s.driverId AND a.lap = s.lap - 1
  JOIN current_lap_times b ON b.raceId = s.raceId AND b.lap = s.lap - 1 AND b.position = a.position - 1)""") + """
SELECT r.circuitId AS circuit_id, count(*) AS attempts, count(*) FILTER (WHERE x.position < y.position) AS successes,
       count(*) FILTER (WHERE x.position < y.position) / count(*) AS success_share
FROM answers n JOIN current_lap_times x ON x.raceId = n.raceId AND x.driverId = n.chaser AND x.lap = n.answer + 1 AND x.position IS NOT NULL
JOIN current_lap_times y ON y.raceId = n.raceId AND y.driverId = n.rival AND y.lap = n.answer + 1 AND y.position IS NOT NULL
JOIN latest_races r ON r.raceId = n.raceId
WHERE n.answer BETWEEN n.stop + 1 AND n.stop + 3 AND r.circuitId IS NOT NULL GROUP BY r.circuitId"""

OVERTAKES_BY_CIRCUIT_SQL = with_ctes(*_TABLES, latest_snapshot_cte("races"), """moves AS (
  SELECT n.raceId, n.driverId, n.lap, p.position AS earlier, n.position AS later
  FROM current_lap_times n JOIN current_lap_times p ON p.raceId = n.raceId AND p.driverId = n.driverId AND p.lap = n.lap - 1
  WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.raceId = n.raceId AND s.driverId = n.driverId AND s.lap IN (n.lap, n.lap - 1)))""",
  """passes AS (SELECT a.raceId, count(*) AS passes FROM moves a JOIN moves b ON a.raceId = b.raceId AND a.lap = b.lap
  AND a.earlier > b.earlier AND a.later < b.later GROUP BY a.raceId)""") + """
SELECT r.year AS race_year, r.circuitId AS circuit_id, count(*) AS races, CAST(coalesce(sum(passes), 0) AS BIGINT) AS overtakes,
       coalesce(sum(passes), 0) / count(*) AS overtakes_per_race
FROM latest_races r LEFT JOIN passes p ON p.raceId = r.raceId
WHERE r.circuitId IS NOT NULL AND r.raceId IN (SELECT raceId FROM current_lap_times) AND r.raceId IN (SELECT raceId FROM current_pit_stops)
GROUP BY r.year, r.circuitId"""

STINT_PACE_LOSS_SQL = with_ctes(*_TABLES, """clean AS (SELECT *, min(milliseconds) OVER (PARTITION BY raceId, driverId) AS fastest,
  1 + (SELECT count(*) FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint
  FROM current_lap_times l WHERE milliseconds IS NOT NULL AND lap <> 1 AND raceId IN (SELECT raceId FROM current_pit_stops)
  AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap IN (l.lap, l.lap - 1)))""") + """
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INTEGER) AS stint, count(*) AS laps, avg(milliseconds) AS mean_ms,
       CASE WHEN count(*) > 1 THEN regr_slope(milliseconds, lap) END AS loss_ms_per_lap
FROM clean WHERE milliseconds * 100 <= fastest * 107 GROUP BY raceId, driverId, stint"""

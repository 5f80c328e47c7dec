"""How races and seasons unfolded: gaps on the road, stops behind the safety car, leads that lasted, late rankings.

Lap analyses group by race and lap or by race and driver, groups bounded by a
race's field and length, so no driver or circuit is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_text_ms
from pitwall.operators.dedupe import all_not_null, keep_first
from pitwall.operators.ranking import competition_rank
from pitwall.plans.ingest import current_table, dedupe_delivery, race_dates
from pitwall.plans.race_craft import stop_laps
from pitwall.plans.sql_common import (
    current_facts_cte,
    first_per_driver_cte,
    lap_text_ms_sql,
    latest_snapshot_cte,
    with_ctes,
)
from pitwall.sources.tables import read_feed

#: A lap is slow when its median time exceeds the race's median by this percentage.
SLOW_LAP_PERCENT = 120


def lap_gaps(laps: DataFrame) -> DataFrame:
    """Elapsed time after every lap, with the gaps to the leader and to the next car ahead on that lap.

    Elapsed time is NULL from the first lap that has no row or no time. A lapped
    car is compared on the lap it has completed; cars with equal times share their gaps.
    """
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    timed = F.when(F.col("lap") >= 1, F.col("milliseconds").cast("bigint"))
    elapsed = F.when((F.col("lap") >= 1) & (F.count(timed).over(so_far) == F.col("lap")), F.sum(timed).over(so_far))
    on_lap = Window.partitionBy("race_id", "lap")
    ahead = on_lap.orderBy("elapsed_ms").rangeBetween(Window.unboundedPreceding, -1)
    return (laps.withColumn("elapsed_ms", elapsed)
            .select("race_id", "driver_id", "lap", "position", "elapsed_ms",
                    (F.col("elapsed_ms") - F.min("elapsed_ms").over(on_lap)).alias("gap_to_leader_ms"),
                    (F.col("elapsed_ms") - F.max("elapsed_ms").over(ahead)).alias("gap_ahead_ms")))


def slow_laps(laps: DataFrame, slow_percent: int = SLOW_LAP_PERCENT) -> DataFrame:
    """``race_id, lap`` of laps on which the whole field was slow, as behind a safety car."""
    lap_pace = laps.groupBy("race_id", "lap").agg(F.median("milliseconds").alias("lap_ms"))
    race_pace = laps.groupBy("race_id").agg(F.median("milliseconds").alias("race_ms"))
    return (lap_pace.join(race_pace, "race_id")
            .filter(F.col("lap_ms") * 100 > F.col("race_ms") * slow_percent).select("race_id", "lap"))


def safety_car_stops(laps: DataFrame, pit_stops: DataFrame, races: DataFrame,
                     slow_percent: int = SLOW_LAP_PERCENT) -> DataFrame:
    """Per circuit, places lost from the lap before a stop to the lap after it, on slow laps and at racing speed."""
    stops = stop_laps(pit_stops).join(
        races.filter(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id"), "race_id")
    # Each place is moved to the stop lap it belongs to, so one join on equal laps finds both.
    places = laps.filter(F.col("position").isNotNull()).select(
        "race_id", "driver_id", F.explode(F.array(
            F.struct((F.col("lap") + 1).alias("lap"), F.col("position").alias("before"), F.lit(None).cast("int").alias("after")),
            F.struct((F.col("lap") - 1).alias("lap"), F.lit(None).cast("int").alias("before"), F.col("position").alias("after"))))
        .alias("place")).select("race_id", "driver_id", "place.*")
    moved = (places.join(stops, ["race_id", "driver_id", "lap"])
             .groupBy("circuit_id", "race_id", "driver_id", "lap").agg(F.max("before").alias("before"), F.max("after").alias("after"))
             .filter(F.col("before").isNotNull() & F.col("after").isNotNull()))
    slow = slow_laps(laps, slow_percent).withColumn("slow", F.lit(True))
    return (moved.join(slow, ["race_id", "lap"], "left")
            .groupBy("circuit_id", F.coalesce("slow", F.lit(False)).alias("slow"))
            .agg(F.count(F.lit(1)).alias("stops"), F.avg(F.col("after") - F.col("before")).alias("avg_places_lost")))


def safety_of_lead_by_lap(laps: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per decade (2001-2010 and so on) and lap: how many leads after that lap became wins."""
    winners = (results.filter(F.col("position") == 1).select("race_id", "driver_id").distinct()
               .withColumn("won", F.lit(True)))
    era_start = (F.floor((F.col("race_year") - 1) / 10) * 10 + 1).cast("int")
    return (laps.filter(F.col("position") == 1).select("race_id", "driver_id", "lap")
            .join(races.select("race_id", era_start.alias("era_start")), "race_id")
            .join(winners, ["race_id", "driver_id"], "left")
            .groupBy("era_start", "lap").agg(F.count(F.lit(1)).alias("leads"), F.count("won").alias("leads_won"))
            .withColumn("win_share", F.col("leads_won") / F.col("leads")))


def driver_teammate_gap_by_season(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team: the exact median gap between teammates' best qualifying times.

    A driver's entry with the lowest qualify id counts. The times of one team in
    one race form a small array, from which each pair gives one gap.
    """
    best = F.least(*[lap_text_ms(session) for session in ("q1", "q2", "q3")])
    entries = (keep_first(qualifying, ["race_id", "driver_id"], [F.col("qualify_id").asc()])
               .select("race_id", "driver_id", "constructor_id", best.alias("best_ms"))
               .filter(all_not_null(["best_ms", "driver_id", "constructor_id"])))
    teams = entries.groupBy("race_id", "constructor_id").agg(F.collect_list("best_ms").alias("times"))
    gaps = F.flatten(F.transform("times", lambda time, i: F.transform(
        F.slice("times", i + 2, F.size("times")), lambda other: F.abs(time - other))))
    return (teams.join(races.select("race_id", "race_year"), "race_id")
            .select("race_year", "constructor_id", F.explode(gaps).alias("gap_ms"))
            .groupBy("race_year", "constructor_id")
            .agg(F.count(F.lit(1)).alias("gaps"), F.median("gap_ms").cast("double").alias("median_gap_ms")))


def _standings(results: DataFrame, prefix: str) -> DataFrame:
    """Season points, wins and rank per driver from rows with a ``race_year``, named after ``prefix``."""
    totals = results.groupBy("race_year", "driver_id").agg(
        F.sum("points").alias(f"{prefix}_points"), F.count_if(F.col("position") == 1).alias(f"{prefix}_wins"))
    return competition_rank(totals, f"{prefix}_rank", ["race_year"],
                            [F.col(f"{prefix}_points").desc(), F.col(f"{prefix}_wins").desc()])


def season_ranks_revised(delivered: DataFrame, races: DataFrame) -> DataFrame:
    """Drivers whose season points, wins or rank changed after the season had closed.

    A season closes with the first results delivery dated on or after its last
    race; seasons without one are left out. ``delivered`` is the whole history of
    results deliveries. Every key meets its closing state and its last state in
    one aggregation, after one shuffle by race.
    """
    # One date per delivery.
    calendar = delivered.agg(F.collect_set("file_date")).scalar()
    closings = (races.groupBy("race_year").agg(F.max("race_date").cast("string").alias("last_race"))
                .withColumn("deliveries", calendar)
                .select("race_year", F.array_min(F.filter("deliveries", lambda day: day >= F.col("last_race"))).alias("closing_date"))
                .filter(F.col("closing_date").isNotNull()))
    accepted = delivered.filter(all_not_null(["raceId", "driverId"])).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        "position", "points", "file_date")
    loaded = dedupe_delivery("results", accepted.repartition("race_id"))
    row = F.struct("driver_id", "points", "position")
    closed = F.col("file_date") <= F.col("closing_date")
    states = (loaded.join(races.select("race_id", "race_year").join(closings, "race_year"), "race_id")
              .groupBy("race_id", "result_id", "race_year")
              .agg(F.max_by(row, "file_date").alias("new"),
                   F.max_by(F.when(closed, row), F.when(closed, F.col("file_date"))).alias("old")))
    old, new = (_standings(states.filter(F.col(side).isNotNull()).select("race_year", f"{side}.*"), side)
                for side in ("old", "new"))
    same = (F.coalesce(F.abs(F.col("old_points") - F.col("new_points")) < 0.001, F.lit(False))
            & F.col("old_wins").eqNullSafe(F.col("new_wins")) & F.col("old_rank").eqNullSafe(F.col("new_rank")))
    return (old.join(new, ["race_year", "driver_id"], "full").filter(~same).join(closings, "race_year")
            .select("race_year", "driver_id", "closing_date", "old_points", "new_points", "old_wins", "new_wins",
                    "old_rank", "new_rank"))


def lap_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elapsed time and gaps of every driver after every lap."""
    return lap_gaps(current_table(spark, source_dir, "lap_times", ("position", "milliseconds")))


def safety_car_stops_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places lost by stops on slow laps and at racing speed, per circuit."""
    return safety_car_stops(current_table(spark, source_dir, "lap_times", ("position", "milliseconds")),
                            current_table(spark, source_dir, "pit_stops", ("lap",)), race_dates(spark, source_dir))


def safety_of_lead_by_lap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a lead after each lap became a win, per decade."""
    return safety_of_lead_by_lap(current_table(spark, source_dir, "lap_times", ("position",)),
                                 current_table(spark, source_dir, "results", ("position",)), race_dates(spark, source_dir))


def driver_teammate_gap_by_season_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median qualifying gap between teammates, per season and team."""
    return driver_teammate_gap_by_season(
        current_table(spark, source_dir, "qualifying", ("driver_id", "constructor_id", "q1", "q2", "q3")),
        race_dates(spark, source_dir))


def season_ranks_revised_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers whose season standing changed after the season's end; needs the delivered tables with their history."""
    return season_ranks_revised(read_feed(spark, source_dir, "results"), race_dates(spark, source_dir))


# Reference SQL over the delivered tables (see ``sql_common``), by plain joins.
_LAPS = current_facts_cte("lap_times", columns=("position", "milliseconds"))
_RACES = latest_snapshot_cte("races")

LAP_GAPS_SQL = with_ctes(_LAPS, """timed AS (SELECT l.*, (
  SELECT CASE WHEN count(p.milliseconds) = l.lap THEN sum(p.milliseconds) END FROM current_lap_times p
  WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap BETWEEN 1 AND l.lap) AS elapsed
  FROM current_lap_times l)""") + """
SELECT t.raceId AS race_id, t.driverId AS driver_id, t.lap, any_value(t.position) AS position,
       CAST(any_value(t.elapsed) AS BIGINT) AS elapsed_ms, CAST(any_value(t.elapsed) - min(o.elapsed) AS BIGINT) AS gap_to_leader_ms,
       CAST(any_value(t.elapsed) - max(o.elapsed) FILTER (WHERE o.elapsed < t.elapsed) AS BIGINT) AS gap_ahead_ms
FROM timed t LEFT JOIN timed o ON o.raceId = t.raceId AND o.lap = t.lap GROUP BY t.raceId, t.driverId, t.lap"""

SAFETY_CAR_STOPS_SQL = with_ctes(
    _LAPS, current_facts_cte("pit_stops", columns=("lap",)), _RACES,
    "stops AS (SELECT DISTINCT raceId, driverId, lap FROM current_pit_stops WHERE lap IS NOT NULL)",
    "pace AS (SELECT raceId, median(milliseconds) AS ms FROM current_lap_times GROUP BY raceId)",
    "lap_pace AS (SELECT raceId, lap, median(milliseconds) AS ms FROM current_lap_times GROUP BY raceId, lap)") + """
SELECT r.circuitId AS circuit_id, coalesce(n.ms * 10 > p.ms * 12, false) AS slow, count(*) AS stops,
       avg(a.position - b.position) AS avg_places_lost
FROM stops s JOIN latest_races r ON r.raceId = s.raceId AND r.circuitId IS NOT NULL
JOIN current_lap_times b ON b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap - 1 AND b.position IS NOT NULL
JOIN current_lap_times a ON a.raceId = s.raceId AND a.driverId = s.driverId AND a.lap = s.lap + 1 AND a.position IS NOT NULL
LEFT JOIN pace p ON p.raceId = s.raceId LEFT JOIN lap_pace n ON n.raceId = s.raceId AND n.lap = s.lap
GROUP BY 1, 2"""

SAFETY_OF_LEAD_BY_LAP_SQL = with_ctes(
    current_facts_cte("lap_times", columns=("position",)), current_facts_cte("results", columns=("position",)), _RACES,
    """leads AS (SELECT CAST(r.year - (r.year - 1) % 10 AS INTEGER) AS era_start, l.lap, EXISTS (SELECT 1 FROM current_results f
  WHERE f.raceId = l.raceId AND f.driverId = l.driverId AND f.position = 1) AS won
  FROM current_lap_times l JOIN latest_races r ON r.raceId = l.raceId WHERE l.position = 1)""") + """
SELECT era_start, lap, count(*) AS leads, count(*) FILTER (WHERE won) AS leads_won, count(*) FILTER (WHERE won) / count(*) AS win_share
FROM leads GROUP BY era_start, lap"""

DRIVER_TEAMMATE_GAP_BY_SEASON_SQL = with_ctes(
    current_facts_cte("qualifying", columns=("driver_id", "constructor_id", "q1", "q2", "q3")), _RACES,
    first_per_driver_cte("entries", "current_qualifying", "qualifyId"),
    f"""timed AS (SELECT raceId, driverId, constructorId,
  least({lap_text_ms_sql('q1')}, {lap_text_ms_sql('q2')}, {lap_text_ms_sql('q3')}) AS ms FROM entries)""") + """
SELECT r.year AS race_year, a.constructorId AS constructor_id, count(*) AS gaps, median(abs(a.ms - b.ms))::DOUBLE AS median_gap_ms
FROM timed a JOIN timed b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
JOIN latest_races r ON r.raceId = a.raceId WHERE a.ms IS NOT NULL AND b.ms IS NOT NULL GROUP BY 1, 2"""

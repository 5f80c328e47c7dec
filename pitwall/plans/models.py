"""Learned and rated views of drivers: points-finish model, teammate strength, Elo.

Features are built with joins and aggregations keyed by driver, team and
season, never with a window over a driver's whole career, so a driver who
races in nearly every race does not become one task. Models are fitted with
Spark MLlib on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import keep_first
from pitwall.plans.ingest import current_table
from pitwall.plans.racing_stats import Sources
from pitwall.session import materialize

FEATURES = ["race_year", "grid_position", "pit_lane_start", "qualifying_position", "has_qualifying",
            "field_size", "driver_prev_rate", "driver_prev_entries", "team_prev_rate", "driver_rate_to_date"]


def _entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """One entry per race and driver (lowest result id) with its season and date."""
    return (keep_first(results, ["race_id", "driver_id"], [F.col("result_id").asc()])
            .join(races.select("race_id", "race_year", "race_date"), "race_id"))


def entry_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Features known before the start: grid, qualifying, field size and earlier seasons' form.

    Earlier form is the share of the driver's (and team's) entries that scored
    in the previous season, plus the driver's share in earlier races of the
    same season; none uses the entry's own finish.
    """
    entries = _entries(results, races).withColumn("scored", (F.col("points") > 0).cast("double"))
    season_driver = entries.groupBy("driver_id", "race_year").agg(
        F.avg("scored").alias("driver_prev_rate"), F.count(F.lit(1)).alias("driver_prev_entries"))
    season_team = entries.groupBy("constructor_id", "race_year").agg(F.avg("scored").alias("team_prev_rate"))
    prev_driver = season_driver.withColumn("race_year", F.col("race_year") + 1)
    prev_team = season_team.withColumn("race_year", F.col("race_year") + 1)
    quali = (keep_first(qualifying, ["race_id", "driver_id"], [F.col("qualify_id").asc()])
             .select("race_id", "driver_id", F.col("position").alias("qualifying_position")))
    field = entries.groupBy("race_id").agg(F.count(F.lit(1)).alias("field_size"))
    # Form earlier in the same season: the driver's scoring share in races on earlier dates.
    # The window holds one driver's season, a group bounded by the races of a season.
    earlier = (Window.partitionBy("driver_id", "race_year")
               .orderBy(F.datediff(F.col("race_date"), F.lit("1900-01-01").cast("date")))
               .rangeBetween(Window.unboundedPreceding, -1))
    same_season = entries.select("race_id", "driver_id", F.avg("scored").over(earlier).alias("driver_rate_to_date"))
    base_rate = F.lit(0.3)
    return (entries.join(prev_driver, ["driver_id", "race_year"], "left")
            .join(prev_team, ["constructor_id", "race_year"], "left")
            .join(quali, ["race_id", "driver_id"], "left")
            .join(field, "race_id")
            .join(same_season, ["race_id", "driver_id"], "left")
            .select("race_id", "driver_id", "race_year", F.col("scored").alias("label"),
                    F.col("race_year").cast("double").alias("race_year_f"),
                    F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.col("field_size")).cast("double")
                    .alias("grid_position"),
                    (F.coalesce(F.col("grid"), F.lit(0)) <= 0).cast("double").alias("pit_lane_start"),
                    F.coalesce(F.col("qualifying_position"), F.col("grid"), F.col("field_size")).cast("double")
                    .alias("qualifying_position"),
                    F.col("qualifying_position").isNotNull().cast("double").alias("has_qualifying"),
                    F.col("field_size").cast("double"),
                    F.coalesce("driver_prev_rate", base_rate).alias("driver_prev_rate"),
                    F.coalesce("driver_prev_entries", F.lit(0)).cast("double").alias("driver_prev_entries"),
                    F.coalesce("team_prev_rate", base_rate).alias("team_prev_rate"),
                    F.coalesce("driver_rate_to_date", "driver_prev_rate", base_rate).alias("driver_rate_to_date"))
            .drop("race_year_f").withColumn("race_year_f", F.col("race_year").cast("double")))


def points_finish_model(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                        last_training_season: int = 2023, predict_season: int = 2024) -> DataFrame:
    """Chance that each entry of ``predict_season`` scores points, learned from earlier seasons."""
    features = materialize(entry_features(results, races, qualifying), results.sparkSession, "entry-features")
    columns = ["race_year_f", *FEATURES[1:]]
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    model = Pipeline(stages=[assembler, GBTClassifier(labelCol="label", featuresCol="features", maxIter=40,
                                                      maxDepth=4, seed=7)]).fit(
        features.filter(F.col("race_year") <= last_training_season))
    scored = model.transform(features.filter(F.col("race_year") == predict_season))
    return scored.select("race_id", "driver_id", vector_to_array("probability")[1].alias("p_points"))


def points_finish_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of scoring points for each 2024 entry, learned from seasons up to 2023."""
    s = Sources(spark, source_dir)
    return points_finish_model(s.facts("results"), s.race_dates(), s.facts("qualifying"))


# ---------------------------------------------------------------------------
# Era-adjusted strength from teammate comparisons
# ---------------------------------------------------------------------------

def teammate_duels(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per ordered teammate pair in a race: ``winner, loser`` by finishing order.

    Pairs are formed only inside one team in one race, a group bounded by the
    size of a race's field.
    """
    entries = (keep_first(results, ["race_id", "driver_id"], [F.col("result_id").asc()])
               .filter(F.col("constructor_id").isNotNull())
               .select("race_id", "constructor_id", "driver_id", "position_order"))
    other = entries.select("race_id", "constructor_id", F.col("driver_id").alias("other_id"),
                           F.col("position_order").alias("other_order"))
    return (entries.join(other, ["race_id", "constructor_id"])
            .filter(F.col("position_order") < F.col("other_order"))
            .select(F.col("driver_id").alias("winner"), F.col("other_id").alias("loser")))


def era_adjusted_driver_strength(results: DataFrame, races: DataFrame, reg: float = 0.01) -> DataFrame:
    """Bradley-Terry strength of each driver from teammate duels, fitted by logistic regression.

    Teammates share a car and an era, so a duel compares drivers net of both;
    chains of teammates across seasons put everyone in a component on one
    scale. Each duel appears once in each direction (label 1 and 0), with a
    one-hot code of the first and second driver; the strength is half the
    difference of a driver's two coefficients, centred on the mean of its
    teammate component. ``comparisons`` counts the driver's duels.
    """
    from pitwall.plans.estimates import teammate_network_components

    spark = results.sparkSession
    # Fitting reads its input many times, so results, duels and coded duels are each computed once and stored.
    results = materialize(results.select("result_id", "race_id", "driver_id", "constructor_id", "position_order"), spark, "strength-results")
    duels = materialize(teammate_duels(results, races), spark, "duels")
    both = (duels.select(F.col("winner").alias("first"), F.col("loser").alias("second"), F.lit(1.0).alias("label"))
            .unionByName(duels.select(F.col("loser").alias("first"), F.col("winner").alias("second"),
                                      F.lit(0.0).alias("label"))))
    counts = both.groupBy(F.col("first").alias("driver_id")).agg(F.count(F.lit(1)).alias("comparisons"))
    drivers = counts.select("driver_id", F.col("driver_id").cast("string").alias("driver"))
    indexer = StringIndexer(inputCol="driver", outputCol="idx", stringOrderType="alphabetAsc").fit(drivers)
    mapping = materialize(indexer.transform(drivers), spark, "driver-index")
    coded = (both.join(mapping.select(F.col("driver_id").alias("first"), F.col("idx").alias("first_idx")), "first")
             .join(mapping.select(F.col("driver_id").alias("second"), F.col("idx").alias("second_idx")), "second")
             .select("first_idx", "second_idx", "label"))
    encoder = OneHotEncoder(inputCols=["first_idx", "second_idx"], outputCols=["first_vec", "second_vec"],
                            dropLast=False)
    assembler = VectorAssembler(inputCols=["first_vec", "second_vec"], outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", fitIntercept=False, regParam=reg,
                            elasticNetParam=0.0, maxIter=200)
    model = Pipeline(stages=[encoder, assembler, lr]).fit(materialize(coded, spark, "coded-duels"))
    # Log odds of each driver against the driver with index 0, from both sides. Half their difference is the driver's
    # strength up to a constant, which centring removes.
    sides = (mapping.select("driver_id", F.col("idx").alias("first_idx"), F.lit(0.0).alias("second_idx"), F.lit(0.5).alias("side"))
             .unionByName(mapping.select("driver_id", F.lit(0.0).alias("first_idx"), F.col("idx").alias("second_idx"), F.lit(-0.5).alias("side"))))
    strengths = (model.transform(sides).groupBy("driver_id")
                 .agg(F.sum(F.col("side") * vector_to_array("rawPrediction")[1]).alias("raw_strength")))
    components = teammate_network_components(results, races)
    rated = materialize(strengths.join(components.select("driver_id", "component_id"), "driver_id"), spark, "strengths")
    centre = rated.groupBy("component_id").agg(F.avg("raw_strength").alias("centre"))
    return (rated.join(centre, "component_id").join(counts, "driver_id")
            .select("driver_id", "component_id", (F.col("raw_strength") - F.col("centre")).alias("strength"),
                    "comparisons"))


def era_adjusted_driver_strength_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver strength net of car and era from teammate duels."""
    s = Sources(spark, source_dir)
    results = current_table(spark, source_dir, "results", ("constructor_id", "position_order"), by_race=True)
    return era_adjusted_driver_strength(results, s.dimension("races"))


# ---------------------------------------------------------------------------
# Elo ratings
# ---------------------------------------------------------------------------

ELO_START = 1500.0
ELO_K = 32.0
ELO_SCHEMA = "driver_id BIGINT, rating DOUBLE, races BIGINT"


def elo_replay(rows, k: float = ELO_K, start: float = ELO_START):
    """Replay races in order with pairwise Elo updates; returns each driver's rating and race count.

    ``rows``: race_date, race_id, driver_id, position_order, and the driver's
    rating and races entering this stretch (NULL for a newcomer). All changes
    of a race apply after the race.
    """
    import numpy as np
    import pandas as pd

    rows = rows.sort_values(["race_date", "race_id", "driver_id"], kind="mergesort")
    ratings, counts = {}, {}
    for d, r, c in zip(rows["driver_id"], rows["rating"], rows["races"]):
        ratings.setdefault(int(d), start if pd.isna(r) else float(r))
        counts.setdefault(int(d), 0 if pd.isna(c) else int(c))
    for _, race in rows.groupby(["race_date", "race_id"], sort=False):
        drivers = race["driver_id"].astype("int64").to_numpy()
        for d in drivers:
            counts[int(d)] += 1
        n = len(drivers)
        if n < 2:
            continue
        order = race["position_order"].to_numpy(dtype=float)
        rating = np.array([ratings[int(d)] for d in drivers])
        expected = 1.0 / (1.0 + 10.0 ** ((rating[None, :] - rating[:, None]) / 400.0))
        score = np.where(order[:, None] < order[None, :], 1.0, np.where(order[:, None] > order[None, :], 0.0, 0.5))
        np.fill_diagonal(score, 0.0)
        np.fill_diagonal(expected, 0.0)
        change = (k / (n - 1)) * (score - expected).sum(axis=1)
        for d, delta in zip(drivers, change):
            ratings[int(d)] += float(delta)
    return pd.DataFrame({"driver_id": list(ratings), "rating": [ratings[d] for d in ratings],
                         "races": [counts[d] for d in ratings]})


def season_stretches(season_rows: dict, max_rows: int) -> list:
    """Consecutive seasons packed into stretches of at most ``max_rows`` entries.

    A single season larger than the budget is a stretch of its own: the races
    inside a season must be replayed in order.
    """
    stretches, current, size = [], [], 0
    for season in sorted(season_rows):
        rows = season_rows[season]
        if current and size + rows > max_rows:
            stretches.append(current)
            current, size = [], 0
        current.append(season)
        size += rows
    if current:
        stretches.append(current)
    return stretches


def driver_elo_ratings(results: DataFrame, races: DataFrame, max_rows_per_step: int = 1_000_000) -> DataFrame:
    """Elo rating of every driver after replaying all races in date order.

    Ratings depend on every earlier race, so the replay is sequential by
    nature. It runs as a chain of Spark steps over stretches of consecutive
    seasons holding at most ``max_rows_per_step`` entries: each step joins the
    stretch's entries to the ratings so far and replays the stretch in one
    task, and the new ratings are written to the checkpoint folder to cut lineage. A step's task
    therefore holds a bounded number of entries, and small tables need few steps.
    """
    entries = (keep_first(results, ["race_id", "driver_id"], [F.col("result_id").asc()])
               .join(races.select("race_id", "race_year", "race_date"), "race_id")
               .select("race_year", "race_date", "race_id", "driver_id", "position_order"))
    spark = results.sparkSession
    entries = materialize(entries, spark, "elo-entries")
    # Entries per season: one row per season.
    season_rows = {r[0]: r[1] for r in entries.groupBy("race_year").count().collect()}
    ratings = spark.createDataFrame([], ELO_SCHEMA)
    for step, stretch in enumerate(season_stretches(season_rows, max_rows_per_step)):
        rows = (entries.filter(F.col("race_year").isin(stretch))
                .join(ratings, "driver_id", "left").withColumn("stretch", F.lit(step)))
        updated = rows.groupBy("stretch").applyInPandas(lambda pdf: elo_replay(pdf), ELO_SCHEMA)
        ratings = (ratings.join(updated.withColumnsRenamed({"rating": "new_rating", "races": "new_races"}),
                                "driver_id", "full")
                   .select("driver_id", F.coalesce("new_rating", "rating").alias("rating"),
                           F.coalesce("new_races", "races").alias("races")))
        ratings = materialize(ratings, spark, "elo-ratings")
    return ratings


def driver_elo_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elo rating and races counted per driver after replaying every race in date order."""
    s = Sources(spark, source_dir)
    return driver_elo_ratings(s.facts("results", "position_order"), s.race_dates())

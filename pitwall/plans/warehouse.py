"""The whole warehouse from raw delivery files: processed and presentation tables, stored and readable by name.

Every table is written completely before its name switches to the new rows. A build that stops leaves each name
with its last complete rows, and a build that is run again replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.dedupe import keep_first
from pitwall.operators.storage import register_view, replace_table
from pitwall.plans import dominance, marts
from pitwall.plans.ingest import LINEAGE, processed_path
from pitwall.plans.loading import catch_up
from pitwall.session import side_by_side
from pitwall.sources.feeds import FEEDS
from pitwall.sources.tables import row_order

PRESENTATION = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results", "ranked_drivers", "ranked_teams")


def build_warehouse(spark: SparkSession, raw_root: str, warehouse: str, database: str) -> DataFrame:
    """Build all tables from the raw files under ``raw_root``; one row per table with its number of rows.

    Facts end as loading every delivery in date order leaves them, dimensions as their latest snapshot. Rows with
    NULL key parts go to the quarantine folder. Each presentation table is computed from tables read by name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse.rstrip('/')}/catalog'")
    catch_up(spark, raw_root, warehouse, before="9999-12-31", raw_files=True)
    for name in FEEDS:
        register_view(spark, processed_path(warehouse, name), f"{database}.{name}")
    stored = lambda name: spark.table(f"{database}.{name}")

    def publish(rows: DataFrame, name: str, *partition_columns: str) -> None:
        replace_table(rows, marts.presentation_path(warehouse, name), *partition_columns)
        register_view(spark, marts.presentation_path(warehouse, name), f"{database}.{name}")

    # A snapshot may repeat an id; the tables keep that, joins need one row.
    races, circuits, drivers, constructors = (
        keep_first(stored(name), [stored(name).columns[0]], row_order(stored(name), tuple(LINEAGE)))
        for name in ("races", "circuits", "drivers", "constructors"))

    def results_and_standings() -> None:
        publish(marts.race_results(stored("results"), races, circuits, drivers, constructors), "race_results")
        publish(marts.driver_standings(stored("race_results")), "driver_standings", "race_year")
        publish(marts.constructor_standings(stored("race_results")), "constructor_standings", "race_year")

    def scores_and_rankings() -> None:
        publish(marts.calculated_race_results(stored("results"), races, drivers, constructors), "calculated_race_results")
        publish(dominance.ranked_drivers(stored("calculated_race_results")), "ranked_drivers")
        publish(dominance.ranked_teams(stored("calculated_race_results")), "ranked_teams")

    side_by_side(lambda build: build(), (results_and_standings, scores_and_rankings))
    counts = None
    for name in (*FEEDS, *PRESENTATION):
        layer = "processed" if name in FEEDS else "presentation"
        c = stored(name).agg(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return counts

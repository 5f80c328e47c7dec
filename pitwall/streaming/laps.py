"""Live lap positions from a stream of lap-timing deliveries.

Each micro-batch merges its lap rows into a keyed lap table (race, driver,
lap), newest delivery first and, within one delivery, the row with the
smallest values, so late laps update their race and rows split over batches
give the same table in any order. The summaries in the race-id folders that
the batch touched are then recomputed from their stored laps and replace those
folders of the positions table. The lap table is the stream's state: it lives in shared
storage, so it survives restarts, and every step runs inside Spark's engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.storage import read_stored, replace_partitions, upsert_latest
from pitwall.plans.ingest import contents, current_facts, race_bucket
from pitwall.streaming.deliveries import for_each_delivery

LAP_KEYS = ["race_id", "driver_id", "lap"]
LAP_VALUES = ["position", "time", "milliseconds"]


def lap_positions_batch(laps: DataFrame) -> DataFrame:
    """Latest lap, its position, distinct laps and elapsed time per race and driver from current lap rows."""
    return (laps.groupBy("race_id", "driver_id").agg(
        F.max("lap").alias("last_lap"), F.max_by("position", "lap").alias("position"),
        F.count(F.lit(1)).alias("laps_seen"),
        F.sum(F.coalesce(F.col("milliseconds"), F.lit(0))).cast("bigint").alias("elapsed_ms")))


def laps_path(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/state/live_laps"


def positions_path(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/presentation/live_lap_positions"


def apply_laps_batch(spark: SparkSession, batch: DataFrame, warehouse: str) -> None:
    """Merge one micro-batch of lap deliveries and refresh the touched positions."""
    held = contents("lap_times", batch)
    if not held.buckets:
        return
    laps = current_facts("lap_times", batch, columns=(*LAP_VALUES, "file_date"), foldered=True)
    upsert_latest(spark, laps, laps_path(warehouse), LAP_KEYS, "race_bucket", "file_date", LAP_VALUES, held.buckets)
    # Whole folders are summed up again: their laps lie together, so little is left to shuffle.
    stored = read_stored(spark, laps_path(warehouse)).filter(F.col("race_bucket").isin(held.buckets))
    refreshed = lap_positions_batch(stored).withColumn("race_bucket", race_bucket()).repartition("race_bucket")
    replace_partitions(refreshed, positions_path(warehouse), "race_bucket")


def start_lap_positions(spark: SparkSession, landing: str, warehouse: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the live positions table current from the lap deliveries that finish in ``landing``.

    All deliveries that wait are merged together: a late lap needs no state between them.
    """
    return for_each_delivery(spark, landing, "lap_times", lambda rows: apply_laps_batch(spark, rows, warehouse),
                             checkpoint, available_now, together=None)


def read_lap_positions(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_stored(spark, positions_path(warehouse)).select(
        "race_id", "driver_id", "last_lap", "position", "laps_seen", "elapsed_ms")

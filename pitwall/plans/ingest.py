"""Ingestion: delivered feed rows into typed, snake_case processed tables.

Snapshot feeds (circuits, races, constructors, drivers) replace their table with
one delivery. Fact feeds (results, pit_stops, lap_times, qualifying) are deltas:
each delivery sets aside rows with NULL key parts, drops in-delivery repeats and
upserts on the feed's merge keys, so a later delivery replaces a row whole.

Because an upsert that replaces whole rows is last-writer-wins per key, loading
every delivery up to a date in order equals one set-based pass: dedupe inside
each delivery, then keep each key's row from its latest delivery. ``current_facts``
computes the state that way in two shuffles, however many deliveries there are;
``load_fact_delivery`` applies a single delivery to a stored table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name, lineage, race_start_timestamp
from pitwall.operators.dedupe import all_not_null, any_null, keep_first
from pitwall.operators.storage import read_stored, replace_table, upsert
from pitwall.sources.feeds import FEEDS, RACE_BUCKET_WIDTH, key_columns
from pitwall.sources.tables import latest_snapshot, read_feed, row_order, up_to

LINEAGE = ["ingestion_date", "data_source", "file_date"]

PROCESSED_COLUMNS = {
    "circuits": ["circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude",
                 "altitude", *LINEAGE],
    "races": ["race_id", "race_year", "round", "circuit_id", "name", "ingestion_date", "race_timestamp"],
    "constructors": ["constructor_id", "constructor_ref", "name", "nationality", *LINEAGE],
    "drivers": ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality", *LINEAGE],
    "results": ["result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
                "position_text", "position_order", "points", "laps", "time", "milliseconds",
                "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed", *LINEAGE],
    "pit_stops": ["race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds", *LINEAGE],
    "lap_times": ["race_id", "driver_id", "lap", "position", "time", "milliseconds", *LINEAGE],
    "qualifying": ["qualify_id", "race_id", "driver_id", "constructor_id", "number", "position",
                   "q1", "q2", "q3", *LINEAGE],
}


def _renamed(name: str, delivered: DataFrame) -> DataFrame:
    feed = FEEDS[name]
    keep = [c for c in delivered.columns if c not in feed.dropped]
    return delivered.select([F.col(c).alias(feed.renames.get(c, c)) for c in keep])


def process_snapshot(name: str, delivered: DataFrame, data_source: str = "",
                     clock: dt.datetime | None = None, extra: tuple = ()) -> DataFrame:
    """Shape delivered snapshot rows into the processed table's columns (plus ``extra`` ones)."""
    stamps = lineage(data_source, clock)
    if name == "races":
        df = delivered.withColumns({"race_timestamp": race_start_timestamp("date", "time"), "race_date": F.col("date"),
                                    "ingestion_date": stamps["ingestion_date"]})
    elif name == "drivers":
        df = delivered.withColumns({"name": full_name("name"), **stamps})
    else:
        df = delivered.withColumns(stamps)
    return _renamed(name, df).select(*PROCESSED_COLUMNS[name], *extra)


def latest_dimension(name: str, delivered: DataFrame, as_of: str | None = None,
                     data_source: str = "", clock: dt.datetime | None = None) -> DataFrame:
    """The newest snapshot of a dimension feed, one row per id, processed."""
    feed = FEEDS[name]
    return process_snapshot(name, latest_snapshot(delivered, feed.id_columns[0], as_of), data_source, clock)


def rejected_facts(name: str, delivered: DataFrame) -> DataFrame:
    """Fact rows set aside because a key part is NULL."""
    return delivered.filter(any_null(FEEDS[name].id_columns))


def dedupe_delivery(name: str, accepted: DataFrame) -> DataFrame:
    """In-delivery dedupe of processed fact rows, then one row per merge key.

    Results keep the lowest result id per race and driver. For every feed, rows
    of one delivery that share a merge key collapse to one (exact repeats count
    once; for differing rows the first in value order is kept).
    """
    feed = FEEDS[name]
    order = row_order(accepted)
    if name == "results":
        accepted = keep_first(accepted, ["file_date", "race_id", "driver_id"],
                              [F.col("result_id").asc(), *order])
    return keep_first(accepted, ["file_date", *feed.merge_keys], order)


def _processed_facts(name: str, delivered: DataFrame) -> DataFrame:
    feed = FEEDS[name]
    accepted = delivered.filter(all_not_null(feed.id_columns))
    return _renamed(name, accepted)


def current_facts(name: str, delivered: DataFrame, as_of: str | None = None, data_source: str = "",
                  clock: dt.datetime | None = None, columns: tuple | None = None, foldered: bool = False,
                  by_race: bool = False) -> DataFrame:
    """State of a processed fact table after loading every delivery up to ``as_of``.

    Equal to upserting the deliveries one by one in date order: each key keeps
    the row of the latest delivery that holds it. With ``columns``, only these
    and the key columns are read, shuffled and returned; of differing rows that
    one delivery holds for a key, the first in the order of these columns counts.

    ``foldered`` adds the storage folder as ``race_bucket`` and shuffles once, by
    folder: all keys hold the race, so no step needs another shuffle, and a write
    into these folders makes one file each instead of one for every task.

    ``by_race`` shuffles once too, by race. Rows are then not sorted before the
    shuffle, and later steps that group or join by race need no other one.
    """
    feed = FEEDS[name]
    facts = _processed_facts(name, up_to(delivered, as_of))
    if columns is not None:
        needed = {*columns, *key_columns(name), "file_date"}
        facts = facts.select([c for c in facts.columns if c in needed])
    order, folder = row_order(facts), ["race_bucket"] if foldered else []
    if foldered:
        facts = facts.withColumn("race_bucket", race_bucket()).repartition("race_bucket")
    elif by_race:
        facts = facts.repartition("race_id")
    if name == "results":
        facts = keep_first(facts, [*folder, "file_date", "race_id", "driver_id"], [F.col("result_id").asc(), *order])
    latest = keep_first(facts, [*folder, *feed.merge_keys], [F.col("file_date").desc(), *order])
    if columns is not None:
        return latest.drop(*{"file_date"}.difference(columns))
    return latest.withColumns(lineage(data_source, clock)).select(*PROCESSED_COLUMNS[name], *folder)


def delivery_facts(name: str, delivered: DataFrame, file_date: str, data_source: str = "",
                   clock: dt.datetime | None = None) -> DataFrame:
    """One delivery's accepted fact rows, deduped and shaped for the upsert."""
    rows = delivered.filter(F.col("file_date") == F.lit(file_date))
    deduped = dedupe_delivery(name, _processed_facts(name, rows))
    return deduped.withColumns(lineage(data_source, clock)).select(PROCESSED_COLUMNS[name])


def current_results(delivered: DataFrame, as_of: str | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Processed results after every delivery up to ``as_of``."""
    return current_facts("results", delivered, as_of, clock=clock)


def race_bucket(column: str = "race_id", width: int = RACE_BUCKET_WIDTH):
    """Storage folder of a fact row: its race id range."""
    return F.floor(F.col(column) / F.lit(width)).cast("bigint")


# ---------------------------------------------------------------------------
# Stored processed tables
# ---------------------------------------------------------------------------

#: Deliveries of up to so many rows are deduped by one task, which saves a shuffle a step.
SMALL_DELIVERY_ROWS = 100_000


@dataclass(frozen=True)
class Contents:
    """What a delivery of a feed holds: rows, rows with a NULL key part, and the storage folders of the others."""

    rows: int
    rejected: int
    buckets: list


def _contents(name: str) -> list:
    feed = FEEDS[name]
    accepted = all_not_null(feed.id_columns)
    bucket = F.lit(None).cast("bigint") if feed.snapshot else F.when(accepted, race_bucket("raceId"))
    return [F.count(F.lit(1)).alias("rows"), F.count_if(~accepted).alias("rejected"), F.collect_set(bucket).alias("buckets")]


def contents(name: str, delivered: DataFrame) -> Contents:
    """Count a delivery's rows and list its folders (one value per race id range) in one pass."""
    return Contents(*delivered.agg(*_contents(name)).first())


def contents_by_date(name: str, delivered: DataFrame) -> DataFrame:
    """:func:`contents` of every delivery of a feed, one row per ``file_date``."""
    return delivered.groupBy("file_date").agg(*_contents(name))


class NoDeliveryRows(RuntimeError):
    """A snapshot load was asked for a delivery that holds no rows of the feed."""


def processed_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/processed/{name}"


def quarantine_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/quarantine/{name}"


def read_processed(spark, warehouse: str, name: str) -> DataFrame:
    """A stored processed table in its declared column order (storage columns dropped)."""
    return read_stored(spark, processed_path(warehouse, name)).select(PROCESSED_COLUMNS[name])


def delivered_or_none(spark, source: str, name: str) -> DataFrame | None:
    """A feed's delivered rows, or None where ``source`` holds no such table because it is a warehouse."""
    try:
        return read_feed(spark, source, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_table(spark, source: str, name: str, columns: tuple | None = None, by_race: bool = False) -> DataFrame:
    """A processed table as it stands after all deliveries, with one row per id in dimension tables.

    ``source`` is a warehouse, whose stored table is read, or a folder of
    delivered tables, from whose whole history the same rows are derived. Callers
    that need few ``columns`` of a fact table name them, so that the history is
    folded without the others, and say ``by_race`` if they go on by race (see :func:`current_facts`).
    """
    snapshot, delivered = FEEDS[name].snapshot, delivered_or_none(spark, source, name)
    if delivered is not None:
        return latest_dimension(name, delivered) if snapshot else current_facts(name, delivered, columns=columns, by_race=by_race)
    stored = read_processed(spark, source, name)
    return keep_first(stored, [stored.columns[0]], row_order(stored, tuple(LINEAGE))) if snapshot else stored


def race_dates(spark, source: str) -> DataFrame:
    """``race_id, race_year, race_date, circuit_id`` of the latest races, from a warehouse or delivered tables."""
    delivered = delivered_or_none(spark, source, "races")
    if delivered is not None:
        return latest_snapshot(delivered, "raceId").select(
            F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
            F.col("date").alias("race_date"), F.col("circuitId").alias("circuit_id"))
    stored = read_stored(spark, processed_path(source, "races"))
    return keep_first(stored, ["race_id"], row_order(stored, tuple(LINEAGE))).select(
        "race_id", "race_year", "race_date", "circuit_id")


def load_snapshot_delivery(spark, name: str, delivered: DataFrame, warehouse: str, file_date: str,
                           data_source: str = "", clock: dt.datetime | None = None,
                           known_non_empty: bool = False) -> None:
    """Replace a processed dimension table with one delivery's snapshot.

    Fails without touching the table when the delivery holds no rows of the
    feed (a caller that has already counted them passes ``known_non_empty``).
    """
    rows = delivered.filter(F.col("file_date") == F.lit(file_date))
    if not known_non_empty and rows.isEmpty():
        raise NoDeliveryRows(f"delivery {file_date} holds no {name} rows")
    # A race's date is stored beside the declared columns, as its start time is NULL where the hour is unknown.
    extra = ("race_date",) if name == "races" else ()
    replace_table(process_snapshot(name, rows, data_source, clock, extra), processed_path(warehouse, name))


def quarantine(name: str, rejected: DataFrame, warehouse: str) -> None:
    """Keep rejected delivered rows with their reason, one folder per delivery.

    Rewriting a delivery's folder makes a reload idempotent.
    """
    (rejected.withColumn("reason", F.lit("null_key")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_date")
     .parquet(quarantine_path(warehouse, name)))


def load_fact_delivery(spark, name: str, delivered: DataFrame, warehouse: str, file_date: str,
                       data_source: str = "", clock: dt.datetime | None = None, held: Contents | None = None) -> None:
    """Upsert one delivery of a fact feed into its processed table.

    Rows with NULL key parts go to quarantine; the rest are deduped within the
    delivery and merged on the feed's keys into race-id range folders. A caller
    that has already looked at the delivery's contents passes them as ``held``.
    """
    rows = delivered.filter(F.col("file_date") == F.lit(file_date))
    held = held or contents(name, rows)
    if held.rejected:
        quarantine(name, rejected_facts(name, rows), warehouse)
    if held.rows <= SMALL_DELIVERY_ROWS:
        source = delivery_facts(name, rows.repartition(1), file_date, data_source, clock).withColumn("race_bucket", race_bucket())
    else:
        source = current_facts(name, rows, None, data_source, clock, foldered=True)
    upsert(spark, source, processed_path(warehouse, name), list(FEEDS[name].merge_keys), "race_bucket", held.buckets)


def store_current_facts(spark, name: str, delivered: DataFrame, warehouse: str, before: str | None = None,
                        data_source: str = "", clock: dt.datetime | None = None) -> None:
    """Write a fact table's state after all deliveries dated before ``before`` in one pass.

    Equal to loading those deliveries one by one, because each key keeps the row
    of its latest delivery either way.
    """
    rows = delivered if before is None else delivered.filter(F.col("file_date") < F.lit(before))
    quarantine(name, rejected_facts(name, rows), warehouse)
    state = current_facts(name, rows, None, data_source, clock, foldered=True)
    replace_table(state, processed_path(warehouse, name), "race_bucket")

"""Stored Parquet tables that readers only ever see complete.

Every write puts its rows into a new folder ``<path>/data/load=<id>/``. Only when all of them are there, one small
file under ``<path>/_versions`` lists the folders that make up the table from then on. A write that stops anywhere
before that leaves the table as it was, and partitions that a write does not touch keep their files. Folders that a
later version no longer lists stay, so readers that began before are not disturbed. One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators.dedupe import keep_first

VERSION_SCHEMA = "version long, columns string, folders array<string>"


class NotStored(LookupError):
    """There is no stored table at a path."""


@dataclass(frozen=True)
class Version:
    """One state of a table: its number, its columns and the folders that hold its rows."""

    number: int
    columns: StructType
    folders: list[str]


def newest_version(spark: SparkSession, path: str) -> Version | None:
    """The version that the last complete write left, or None if there was none."""
    try:
        log = spark.read.schema(VERSION_SCHEMA).json(f"{path.rstrip('/')}/_versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = log.agg(F.max(F.struct("version", "columns", "folders"))).first()[0]
    return newest and Version(newest.version, StructType.fromJson(json.loads(newest.columns)), newest.folders)


def _record(spark: SparkSession, path: str, version: Version) -> None:
    """Make ``version`` the newest one; the file appears as a whole or not at all."""
    folders = F.split(F.lit("\n".join(version.folders)), "\n") if version.folders else F.array().cast("array<string>")
    row = spark.range(1, numPartitions=1).select(F.lit(version.number).alias("version"), F.lit(version.columns.json()).alias("columns"), folders.alias("folders"))
    row.write.mode("append").json(f"{path.rstrip('/')}/_versions")


def is_stored(spark: SparkSession, path: str) -> bool:
    return newest_version(spark, path) is not None


def _rows(spark: SparkSession, path: str, version: Version) -> DataFrame:
    if not version.folders:
        return spark.createDataFrame([], version.columns)
    data = f"{path.rstrip('/')}/data"
    rows = spark.read.schema(version.columns).option("basePath", data).parquet(*(f"{data}/{folder}" for folder in version.folders))
    return rows.select(version.columns.fieldNames())


def stored_rows(spark: SparkSession, path: str) -> int:
    """Number of rows of the table at ``path``, 0 if there is none."""
    version = newest_version(spark, path)
    return _rows(spark, path, version).count() if version else 0


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the table's newest version, with the columns and types they were written with."""
    version = newest_version(spark, path)
    if version is None:
        raise NotStored(path)
    return _rows(spark, path, version)


def _write(df: DataFrame, path: str, partition_columns: tuple, old: Version | None, keep_others: bool) -> None:
    """Write ``df`` once and switch to it; with ``keep_others``, partitions that it lacks stay as they are."""
    load = f"load={uuid.uuid4().hex[:12]}"
    target = f"{path.rstrip('/')}/data/{load}"
    df.write.partitionBy(*partition_columns).parquet(target)
    folders = [load]
    if partition_columns:
        files = df.sparkSession.read.schema(df.schema).parquet(target).inputFiles()
        folders = sorted({load + unquote(file).rsplit("/", 1)[0].split(load, 1)[1] for file in files})
    if old and keep_others:
        partition = lambda folder: folder.split("/", 1)[1]
        written = set(map(partition, folders))
        folders += [folder for folder in old.folders if partition(folder) not in written]
    _record(df.sparkSession, path, Version(old.number + 1 if old else 0, df.schema, folders))


def replace_table(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Replace the whole table at ``path``, partitions that ``df`` lacks included. ``df`` may read the table itself."""
    _write(df, path, partition_columns, newest_version(df.sparkSession, path), keep_others=False)


def replace_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Replace the partitions that ``df`` has rows for and leave all others."""
    _write(df, path, partition_columns, newest_version(df.sparkSession, path), keep_others=True)


def upsert(spark: SparkSession, source: DataFrame, path: str, keys: list, partition_column: str,
           touched: list | None = None) -> None:
    """Merge ``source`` into the table at ``path`` on ``keys``: matched rows are replaced, new ones added.

    The touched partitions are written once, each by one task. ``partition_column`` must be a function of the keys,
    so a key's old row is in a partition that the source touches. Keys must be NULL-free and unique in the source,
    which is computed more than once: store it first where that is costly. A caller that knows the partitions of
    the source passes them as ``touched``. A missing table is created.
    """
    def merged(source: DataFrame, target: DataFrame) -> DataFrame:
        kept = target.join(source.select(*keys), keys, "left_anti")
        return source.unionByName(kept).repartition(partition_column)

    _merge(spark, source, path, partition_column, touched, merged)


def upsert_latest(spark: SparkSession, source: DataFrame, path: str, keys: list, partition_column: str,
                  order_column: str = "file_date", tie_columns: list | None = None, touched: list | None = None) -> None:
    """:func:`upsert` in which a stored row survives when it is newer than the source row.

    Newness is ``order_column`` (the delivery date). On equal dates the source
    wins, unless ``tie_columns`` are given: then the row whose values in them
    come first (NULL first) is kept, so rows of one delivery split over several
    merges give the same result in any order. Reapplying a delivery is
    idempotent, and applying deliveries in any order leaves each key with its
    newest row, as loading them in date order would.
    """
    def merged(source: DataFrame, target: DataFrame) -> DataFrame:
        both = source.withColumn("__stored", F.lit(False)).unionByName(target.withColumn("__stored", F.lit(True)))
        ties = [F.col(c).asc_nulls_first() for c in tie_columns or []]
        # Equal keys share a partition, so rows dealt out by partition need no second shuffle.
        return keep_first(both.repartition(partition_column), [partition_column, *keys],
                          [F.col(order_column).desc(), *ties, F.col("__stored")]).drop("__stored")

    _merge(spark, source, path, partition_column, touched, merged)


def _merge(spark: SparkSession, source: DataFrame, path: str, partition_column: str, touched: list | None,
           merged: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the partitions that ``source`` touches by ``merged(source, their stored rows)``."""
    old = newest_version(spark, path)
    if old is None:
        _write(source, path, (partition_column,), None, keep_others=False)
        return
    if touched is None:
        # One value per touched partition: bounded by the number of partitions.
        touched = [r[0] for r in source.select(partition_column).distinct().collect()]
    if touched:
        target = _rows(spark, path, old).filter(F.col(partition_column).isin(touched))
        _write(merged(source, target), path, (partition_column,), old, keep_others=True)


def register_view(spark: SparkSession, path: str, name: str) -> None:
    """Make the newest version of the table at ``path`` readable by ``name``, a view of the catalog.

    The view keeps naming the same complete files until it is registered again.
    """
    version = newest_version(spark, path)
    if version is None:
        raise NotStored(path)
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in version.columns)
    loads: dict[str, list[str]] = {}
    for folder in version.folders:
        load, _, partition = folder.partition("/")
        values = (value.partition("=") for value in filter(None, partition.split("/")))
        loads.setdefault(load, []).append(" AND ".join(f"`{c}` <=> {_literal(v)}" for c, _, v in values) or "true")
    parts = [f"SELECT {columns} FROM parquet.`{path.rstrip('/')}/data/{load}` AS files WHERE {' OR '.join(f'({t})' for t in tests)}" for load, tests in loads.items()]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in version.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(parts) or f'SELECT {nothing} WHERE false'}")


def _literal(value: str) -> str:
    """SQL text of a partition value as its folder is named."""
    if value == "__HIVE_DEFAULT_PARTITION__":
        return "NULL"
    return "'" + unquote(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

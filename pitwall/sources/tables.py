"""Readers of the delivered feed tables and their latest snapshots.

Delivered tables are stored one Parquet table per feed (``<folder>/<feed>.parquet``)
with every delivery's rows and their ``file_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.dedupe import keep_first
from pitwall.sources.feeds import FEEDS


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """All delivered rows of one feed, typed to its declared schema."""
    schema = FEEDS[name].delivered_schema
    df = spark.read.parquet(feed_path(source_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Any other Parquet table of the same folder, as stored."""
    return spark.read.parquet(feed_path(source_dir, name))


def up_to(delivered: DataFrame, file_date: str | None) -> DataFrame:
    """Rows of deliveries dated on or before ``file_date`` (all rows when None)."""
    if file_date is None:
        return delivered
    return delivered.filter(F.col("file_date") <= F.lit(file_date))


def latest_delivery_date(delivered: DataFrame, as_of: str | None = None) -> Column:
    """Scalar subquery: the greatest ``file_date`` (on or before ``as_of``)."""
    return up_to(delivered, as_of).agg(F.max("file_date")).scalar()


def row_order(df: DataFrame, exclude: tuple = ("file_date",)) -> list:
    """A total order over a row's values, used to pick one of several differing rows.

    Struct fields are ordered one by one so the order is the same in any engine.
    """
    order = []
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        if field.dataType.typeName() == "struct":
            for sub in field.dataType.fields:
                order.append(F.col(field.name).getField(sub.name).asc_nulls_first())
        else:
            order.append(F.col(field.name).asc_nulls_first())
    return order


def latest_snapshot(delivered: DataFrame, id_column: str, as_of: str | None = None) -> DataFrame:
    """The newest full snapshot of a dimension feed, one row per id.

    Repeated identical rows count once; when a snapshot holds differing rows for
    one id, the first in :func:`row_order` is kept. The date is found by a scalar
    subquery, which Spark pushes into the Parquet scan as a runtime filter.
    """
    snapshot = delivered.filter(F.col("file_date") == latest_delivery_date(delivered, as_of))
    return keep_first(snapshot, [id_column], row_order(snapshot))

"""Sharding of vector tables for searches that take every query to every shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column | str) -> Column:
    """Whether a vector is given and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad if isinstance(vector, str) else vector.isNotNull() & ~bad


def in_shards(rows: DataFrame, group: list[str], row_id: str, shard_rows: int) -> DataFrame:
    """Add ``shard`` and ``shards``: each group is dealt by a hash of the id into shards of about ``shard_rows``."""
    counts = rows.groupBy(*group).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    return rows.join(counts, group).withColumn("shard", F.pmod(F.xxhash64(row_id), "shards").cast("int"))


def for_each_shard(rows: DataFrame, name: str) -> DataFrame:
    """Repeat each row once for every shard of its group, numbered in column ``name``."""
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))

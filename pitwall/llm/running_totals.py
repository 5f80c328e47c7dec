"""Running totals within groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS = 12


def shuffled_order(seed: int, *columns: str) -> Column:
    """A seeded pseudo-random sort key of a row; ties are broken by the columns themselves."""
    mixed = F.xxhash64(F.lit(seed), *columns)
    return F.struct(F.shiftrightunsigned(mixed, 64 - SLICE_BITS).alias("slice"), mixed.alias("mixed"), *columns)


def with_running_total(rows: DataFrame, group: list[str], order: str, size: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``size`` over the rows of a group up to and with this one, by ``order``.

    ``order`` is a column made by :func:`shuffled_order`. Each group is cut into 4,096 slices of that order;
    the slices' sums are added up first, so one task only ever sorts one slice. Group columns must not be null.
    Rows with equal keys stand in any order, each with a total of its own.
    """
    cut = rows.withColumn("_slice", F.col(f"{order}.slice"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*group, "_slice").agg(F.sum(size).alias("_sum"))
        .select(*group, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        cut.withColumn("_inside", F.sum(size).over(inside))
        .join(starts, [*group, "_slice"])
        .withColumn(out, F.col("_start") + F.col("_inside"))
        .drop("_slice", "_inside", "_start")
    )

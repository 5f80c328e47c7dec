"""Keyed dedupe that is deterministic and cheap to shuffle.

``row_number() == 1`` over a key lets Spark plan a ``WindowGroupLimit`` on the map
side, so most duplicates are dropped before the shuffle, and the survivor is
fixed by the order instead of being arbitrary as with ``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_number"


def keep_first(df: DataFrame, keys: list, order: list) -> DataFrame:
    """One row per key: the first by ``order`` (Columns, already directed)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(window)).filter(F.col(_RN) == 1).drop(_RN)


def all_not_null(columns) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_null(columns) -> Column:
    return ~all_not_null(columns)

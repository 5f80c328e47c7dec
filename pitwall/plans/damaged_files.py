"""Load raw files that hold damaged records: sound rows into a typed table, damaged text into quarantine.

Each record is parsed once and written once, into one stored table whose
partitions keep sound rows and damaged records apart. Reading either side
touches only its own folders, and a load that stops leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.storage import read_stored, replace_table
from pitwall.sources.feeds import FEEDS
from pitwall.sources.raw import read_raw_records


def checked_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/checked/{name}"


def load_checked(spark: SparkSession, root: str, warehouse: str, name: str) -> None:
    """Load all raw deliveries of a feed under ``root``, damaged records included.

    A record is damaged when it is incomplete or a field's text does not fit its
    declared type. Missing, NULL and empty fields are sound.
    """
    records = read_raw_records(spark, name, root, "line")
    replace_table(records.withColumn("damaged", F.col("line").isNotNull()), checked_path(warehouse, name), "damaged")


def sound_rows(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The typed rows of a feed's sound records, with their ``file_date``."""
    return read_stored(spark, checked_path(warehouse, name)).filter(~F.col("damaged")).drop("damaged", "line")


def quarantined_lines(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """``feed, file_date, line``: the full text of every damaged record."""
    return (read_stored(spark, checked_path(warehouse, name)).filter(F.col("damaged"))
            .select(F.lit(name).alias("feed"), "file_date", "line"))


def load_damaged_files(spark: SparkSession, root: str, warehouse: str, feeds: tuple = tuple(FEEDS)) -> DataFrame:
    """Load ``feeds`` from raw files; per feed and delivery, the records read, loaded and set aside."""
    report = None
    for name in feeds:
        load_checked(spark, root, warehouse, name)
        counts = (read_stored(spark, checked_path(warehouse, name)).groupBy(F.lit(name).alias("feed"), "file_date")
                  .agg(F.count(F.lit(1)).alias("lines_read"), F.count_if(~F.col("damaged")).alias("rows_loaded"),
                       F.count_if("damaged").alias("lines_quarantined")))
        report = counts if report is None else report.unionByName(counts)
    return report

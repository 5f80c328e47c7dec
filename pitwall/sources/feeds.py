"""Declared schemas and load rules of the eight racing feeds.

Each feed arrives in weekly deliveries; every delivered row carries ``file_date``
(``yyyy-MM-dd``), the delivery it came in. Dimension feeds are full snapshots and
replace their processed table; fact feeds are deltas merged on their keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

LONG, INT, DOUBLE, TEXT, DATE = LongType(), IntegerType(), DoubleType(), StringType(), DateType()


def columns(**types: DataType) -> StructType:
    """A schema of nullable columns in the order given."""
    return StructType([StructField(name, kind) for name, kind in types.items()])


@dataclass(frozen=True)
class Feed:
    """How one feed is delivered, typed, renamed and stored."""

    name: str
    raw_schema: StructType  # delivered columns, without file_date, in file order
    raw_format: str  # csv_header, json_lines, json_array, csv_folder, json_array_folder
    renames: dict = field(default_factory=dict)  # delivered name -> processed name
    dropped: tuple = ()  # delivered columns the processed table leaves out
    id_columns: tuple = ()  # delivered key columns (raw names)
    merge_keys: tuple = ()  # processed merge keys; empty for snapshot feeds
    snapshot: bool = False

    @property
    def delivered_schema(self) -> StructType:
        """Schema of the delivered table: raw columns plus ``file_date``."""
        return StructType([*self.raw_schema.fields, StructField("file_date", TEXT)])


CIRCUITS = Feed(
    name="circuits",
    raw_schema=columns(circuitId=LONG, circuitRef=TEXT, name=TEXT, location=TEXT, country=TEXT, lat=DOUBLE,
                       lng=DOUBLE, alt=DOUBLE, url=TEXT),
    raw_format="csv_header",
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
             "lng": "longitude", "alt": "altitude"},
    dropped=("url",),
    id_columns=("circuitId",),
    snapshot=True,
)

RACES = Feed(
    name="races",
    raw_schema=columns(raceId=LONG, year=INT, round=INT, circuitId=LONG, name=TEXT, date=DATE, time=TEXT,
                       url=TEXT),
    raw_format="csv_header",
    renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    dropped=("date", "time", "url"),
    id_columns=("raceId",),
    snapshot=True,
)

CONSTRUCTORS = Feed(
    name="constructors",
    raw_schema=columns(constructorId=LONG, constructorRef=TEXT, name=TEXT, nationality=TEXT, url=TEXT),
    raw_format="json_lines",
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    dropped=("url",),
    id_columns=("constructorId",),
    snapshot=True,
)

DRIVERS = Feed(
    name="drivers",
    raw_schema=columns(driverId=LONG, driverRef=TEXT, number=INT, code=TEXT, name=columns(forename=TEXT,
                       surname=TEXT), dob=DATE, nationality=TEXT, url=TEXT),
    raw_format="json_lines",
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    dropped=("url",),
    id_columns=("driverId",),
    snapshot=True,
)

RESULTS = Feed(
    name="results",
    raw_schema=columns(resultId=LONG, raceId=LONG, driverId=LONG, constructorId=LONG, number=INT, grid=INT,
                       position=INT, positionText=TEXT, positionOrder=INT, points=DOUBLE, laps=INT, time=TEXT,
                       milliseconds=INT, fastestLap=INT, rank=INT, fastestLapTime=TEXT,
                       fastestLapSpeed=DOUBLE, statusId=INT),
    raw_format="json_lines",
    renames={"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id", "positionText": "position_text",
             "positionOrder": "position_order", "fastestLap": "fastest_lap",
             "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
    dropped=("statusId",),
    id_columns=("raceId", "driverId"),
    merge_keys=("result_id", "race_id"),
)

PIT_STOPS = Feed(
    name="pit_stops",
    raw_schema=columns(raceId=LONG, driverId=LONG, stop=INT, lap=INT, time=TEXT, duration=TEXT,
                       milliseconds=INT),
    raw_format="json_array",
    renames={"raceId": "race_id", "driverId": "driver_id"},
    id_columns=("raceId", "driverId", "stop"),
    merge_keys=("race_id", "driver_id", "stop"),
)

LAP_TIMES = Feed(
    name="lap_times",
    raw_schema=columns(raceId=LONG, driverId=LONG, lap=INT, position=INT, time=TEXT, milliseconds=INT),
    raw_format="csv_folder",
    renames={"raceId": "race_id", "driverId": "driver_id"},
    id_columns=("raceId", "driverId", "lap"),
    merge_keys=("race_id", "driver_id", "lap"),
)

QUALIFYING = Feed(
    name="qualifying",
    raw_schema=columns(qualifyId=LONG, raceId=LONG, driverId=LONG, constructorId=LONG, number=INT,
                       position=INT, q1=TEXT, q2=TEXT, q3=TEXT),
    raw_format="json_array_folder",
    renames={"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id"},
    id_columns=("qualifyId", "raceId"),
    merge_keys=("qualify_id", "race_id"),
)

FEEDS = {f.name: f for f in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)}


def key_columns(name: str) -> tuple:
    """Processed names of the columns that identify a fact row or may not be NULL in it."""
    feed = FEEDS[name]
    return tuple(dict.fromkeys([*feed.merge_keys, *(feed.renames.get(c, c) for c in feed.id_columns)]))


SNAPSHOT_FEEDS = ("circuits", "races", "constructors", "drivers")
FACT_FEEDS = ("results", "pit_stops", "lap_times", "qualifying")

# Fact tables are stored in folders of consecutive race ids; a range bucket keeps
# a few large files per folder instead of one tiny folder per race.
RACE_BUCKET_WIDTH = 1000

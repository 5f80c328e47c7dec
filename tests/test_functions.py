"""Column expressions on awkward values."""

import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions.columns import full_name, lap_text_ms, month_name, pit_duration_ms, race_start_timestamp


def test_race_start_timestamp(spark):
    # Made-up start times for the test: valid, placeholder, missing and malformed text.
    rows = [("14:10:00", dt.datetime(2020, 3, 15, 14, 10)), ("\\N", None), (None, None), ("TBC", None),
            ("15h00", None), ("14:10", None), ("9:00:00", None), ("25:00:00", None), (" 14:10:00", None)]
    df = spark.createDataFrame([(dt.date(2020, 3, 15), t) for t, _ in rows], "d DATE, t STRING")
    got = [r[0] for r in df.select(race_start_timestamp("d", "t")).collect()]
    assert got == [want for _, want in rows]


def test_race_start_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 15), "14:10:00")], "d DATE, t STRING")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        epoch = df.select(F.unix_timestamp(race_start_timestamp("d", "t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert epoch == int(dt.datetime(2020, 3, 15, 14, 10, tzinfo=dt.timezone.utc).timestamp())


def test_lap_and_pit_texts(spark):
    texts = ["1:31.250", "0:59.999", "12:00.001", "31.250", "\\N", "", None, "1:31.25", "1:3.250", "abc", "2:05.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    lap = [r[0] for r in df.select(lap_text_ms("t")).collect()]
    assert lap == [91250, 59999, 720001, None, None, None, None, None, None, None, None]
    pit = [r[0] for r in df.select(pit_duration_ms("t")).collect()]
    assert pit == [91250, 59999, 720001, 31250, None, None, None, None, None, None, None]


def test_full_name_and_month_name(spark):
    # Made-up names for the test: blanks, NULL parts and non-ASCII letters kept as delivered.
    rows = [("Jean Luc", "Vorel "), (None, "Solo"), ("Ana", None), ("Émile", "van Torberg")]
    df = spark.createDataFrame([({"forename": f, "surname": s},) for f, s in rows],
                               "name STRUCT<forename: STRING, surname: STRING>")
    assert [r[0] for r in df.select(full_name("name")).collect()] == [
        "Jean Luc Vorel ", None, None, "Émile van Torberg"]
    months = spark.createDataFrame([(m,) for m in [1, 6, 12, 0, 13, None]], "m INT")
    assert [r[0] for r in months.select(month_name("m")).collect()] == [
        "January", "June", "December", None, None, None]

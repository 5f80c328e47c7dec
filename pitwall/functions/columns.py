"""Column expressions for the racing feeds.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never calls back into Python. The tolerant ``try_`` forms keep
ANSI mode on without failing a load on dirty text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; a month number n maps to entry n - 1.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


def clock_column(clock: dt.datetime | None = None) -> Column:
    """One clock reading for a whole query: the given instant, else the query's start."""
    if clock is None:
        return F.current_timestamp()
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    return F.lit(clock).cast("timestamp")


def lineage(data_source: str = "", clock: dt.datetime | None = None) -> dict:
    """Audit columns stamped by every load: load time and source label."""
    return {"ingestion_date": clock_column(clock), "data_source": F.lit(data_source)}


def race_start_timestamp(date: Column | str, time: Column | str) -> Column:
    """Race start from a DATE and ``HH:mm:ss`` text, read as UTC.

    Anything other than exactly two-digit ``HH:mm:ss`` (``\\N``, ``TBC``, ``15h00``,
    ``14:10``) gives NULL instead of failing. The explicit offset makes the
    result independent of the session time zone.
    """
    text = F.concat(F.date_format(F.col(date) if isinstance(date, str) else date, "yyyy-MM-dd"),
                    F.lit(" "), F.col(time) if isinstance(time, str) else time, F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z"))


def full_name(name: Column | str) -> Column:
    """``forename surname`` exactly as delivered; NULL when either part is NULL."""
    col = F.col(name) if isinstance(name, str) else name
    return F.concat(col.getField("forename"), F.lit(" "), col.getField("surname"))


_LAP_TEXT = r"^(\d+):(\d{2})\.(\d{3})\z"
_SECONDS_TEXT = r"^(\d+)\.(\d{3})\z"


def _int_group(col: Column, pattern: str, group: int) -> Column:
    """A group of digits as a number; NULL where it has more digits than any time."""
    return F.regexp_extract(col, pattern, group).try_cast("int").cast("bigint")


def lap_text_ms(text: Column | str) -> Column:
    """``m:ss.SSS`` lap or session time in milliseconds; NULL for any other text."""
    col = F.col(text) if isinstance(text, str) else text
    ms = (_int_group(col, _LAP_TEXT, 1) * 60000 + _int_group(col, _LAP_TEXT, 2) * 1000
          + _int_group(col, _LAP_TEXT, 3))
    return F.when(col.rlike(_LAP_TEXT), ms).try_cast("int")


def pit_duration_ms(text: Column | str) -> Column:
    """Pit-stop duration ``ss.SSS`` or ``m:ss.SSS`` in milliseconds; NULL otherwise."""
    col = F.col(text) if isinstance(text, str) else text
    seconds = _int_group(col, _SECONDS_TEXT, 1) * 1000 + _int_group(col, _SECONDS_TEXT, 2)
    return (F.when(col.rlike(_SECONDS_TEXT), seconds)
            .when(col.rlike(_LAP_TEXT), lap_text_ms(col))
            .cast("bigint"))


def month_name(month_number: Column | str) -> Column:
    """English name of a month number 1-12; NULL for anything else."""
    col = F.col(month_number) if isinstance(month_number, str) else month_number
    expr = None
    for number, name in enumerate(MONTH_NAMES, start=1):
        expr = F.when(col == number, name) if expr is None else expr.when(col == number, name)
    return expr

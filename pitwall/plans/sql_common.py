"""SQL text shared by the reference queries that check the jobs.

Each job with a precise definition carries a SQL constant that computes the same
result over the delivered tables registered as views under their feed names.
The tests run that SQL in DuckDB and compare it with the Spark job. These
common table expressions state the two building blocks once: the current state
of a fact table, and the newest snapshot of a dimension.
"""

from __future__ import annotations

from pitwall.sources.feeds import FEEDS, key_columns


def _order_list(feed_name: str, exclude: tuple = ("file_date",), processed: bool = False,
                only: set | None = None) -> str:
    """ORDER BY list matching ``row_order``: every column (or those in ``only``) in schema order, NULLs first."""
    feed = FEEDS[feed_name]
    parts = []
    for field in feed.delivered_schema.fields:
        if field.name in exclude or (processed and field.name in feed.dropped):
            continue
        if only is not None and feed.renames.get(field.name, field.name) not in only:
            continue
        if field.dataType.typeName() == "struct":
            parts += [f"{field.name}.{sub.name} ASC NULLS FIRST" for sub in field.dataType.fields]
        else:
            parts.append(f"{field.name} ASC NULLS FIRST")
    return ", ".join(parts)


def latest_snapshot_cte(feed_name: str, as_of: str | None = None) -> str:
    """CTE ``latest_<feed>``: the newest snapshot, one delivered row per id."""
    feed = FEEDS[feed_name]
    key = feed.id_columns[0]
    bound = f" WHERE file_date <= '{as_of}'" if as_of else ""
    return (f"latest_{feed_name} AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {_order_list(feed_name)}) AS rn FROM {feed_name} "
            f"WHERE file_date = (SELECT max(file_date) FROM {feed_name}{bound})) WHERE rn = 1)")


def current_facts_cte(feed_name: str, as_of: str | None = None, columns: tuple | None = None) -> str:
    """CTE ``current_<feed>``: each merge key's row from its latest delivery, camelCase columns.

    ``columns`` are the processed columns that the query uses, as ``current_facts`` takes them.
    """
    feed = FEEDS[feed_name]
    bound = f" AND file_date <= '{as_of}'" if as_of else ""
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in feed.id_columns)
    order = _order_list(feed_name, processed=True,
                        only=None if columns is None else {*columns, *key_columns(feed_name)})
    inv = {v: k for k, v in feed.renames.items()}
    merge = ", ".join(inv.get(k, k) for k in feed.merge_keys)
    accepted = f"(SELECT * FROM {feed_name} WHERE {not_null}{bound})"
    if feed_name == "results":
        accepted = (f"(SELECT * EXCLUDE (rn0) FROM (SELECT *, row_number() OVER (PARTITION BY file_date, "
                    f"raceId, driverId ORDER BY resultId, {order}) AS rn0 FROM {accepted}) WHERE rn0 = 1)")
    return (f"current_{feed_name} AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {merge} ORDER BY file_date DESC, {order}) AS rn FROM {accepted}) WHERE rn = 1)")



def race_start_sql(date: str = "date", time: str = "time") -> str:
    """Start timestamp from date and exactly ``HH:mm:ss`` text, NULL otherwise."""
    return (f"CASE WHEN regexp_full_match({time}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN "
            f"try_strptime(strftime({date}, '%Y-%m-%d') || ' ' || {time}, '%Y-%m-%d %H:%M:%S') END")


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


SCORED_CTE = (
    "scored AS (SELECT r.year AS race_year, c.name AS team_name, "
    "d.name.forename || ' ' || d.name.surname AS driver_name, f.position, f.points, "
    "CAST(11 - f.position AS INTEGER) AS calculated_points "
    "FROM current_results f JOIN latest_races r ON f.raceId = r.raceId "
    "JOIN latest_drivers d ON f.driverId = d.driverId "
    "JOIN latest_constructors c ON f.constructorId = c.constructorId "
    "WHERE f.position BETWEEN 1 AND 10)"
)

SCORED_RESULT_COLUMNS = ("constructor_id", "position", "points")

SCORED_SQL_PREFIX = with_ctes(current_facts_cte("results", columns=SCORED_RESULT_COLUMNS), latest_snapshot_cte("races"),
                              latest_snapshot_cte("drivers"), latest_snapshot_cte("constructors"), SCORED_CTE)

RACE_RESULTS_CTE = (
    "race_results AS (SELECT f.raceId AS race_id, r.year AS race_year, r.name AS race_name, "
    f"{race_start_sql('r.date', 'r.time')} AS race_date, ci.location AS circuit_location, "
    "d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number, "
    "d.nationality AS driver_nationality, c.name AS team, f.grid, f.fastestLap AS fastest_lap, "
    "f.time AS race_time, f.points, f.position, f.file_date "
    "FROM current_results f JOIN latest_races r ON f.raceId = r.raceId "
    "JOIN latest_circuits ci ON r.circuitId = ci.circuitId "
    "JOIN latest_drivers d ON f.driverId = d.driverId "
    "JOIN latest_constructors c ON f.constructorId = c.constructorId)"
)

RACE_RESULTS_SQL_PREFIX = with_ctes(current_facts_cte("results"), latest_snapshot_cte("races"),
                                    latest_snapshot_cte("circuits"), latest_snapshot_cte("drivers"),
                                    latest_snapshot_cte("constructors"), RACE_RESULTS_CTE)


def lap_text_ms_sql(col: str) -> str:
    """``m:ss.SSS`` text in milliseconds, NULL for other text."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]+:[0-9]{{2}}\\.[0-9]{{3}}') THEN "
            f"CAST(CAST(regexp_extract({col}, '^([0-9]+):', 1) AS BIGINT) * 60000 "
            f"+ CAST(regexp_extract({col}, ':([0-9]{{2}})\\.', 1) AS BIGINT) * 1000 "
            f"+ CAST(regexp_extract({col}, '\\.([0-9]{{3}})$', 1) AS BIGINT) AS INTEGER) END")


def pit_duration_ms_sql(col: str) -> str:
    """``ss.SSS`` or ``m:ss.SSS`` text in milliseconds, NULL for other text."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]+\\.[0-9]{{3}}') THEN "
            f"CAST(regexp_extract({col}, '^([0-9]+)\\.', 1) AS BIGINT) * 1000 "
            f"+ CAST(regexp_extract({col}, '\\.([0-9]{{3}})$', 1) AS BIGINT) "
            f"ELSE CAST({lap_text_ms_sql(col)} AS BIGINT) END")


def first_per_driver_cte(name: str, source: str, order: str) -> str:
    """CTE ``name``: lowest-``order`` row per race and driver of ``source``."""
    return (f"{name} AS (SELECT * EXCLUDE (rn1) FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId "
            f"ORDER BY {order}) AS rn1 FROM {source}) WHERE rn1 = 1)")


DRIVER_NAME_SQL = "d.name.forename || ' ' || d.name.surname"

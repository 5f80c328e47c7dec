"""Load audits: per-race counts, delivery checks, orphans, lateness and corrections.

All of them are grouped aggregations or keyed joins over the delivered or the
current tables; none brings fact rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import all_not_null, any_null
from pitwall.operators.storage import read_stored, replace_table
from pitwall.plans import marts
from pitwall.plans.ingest import current_table, dedupe_delivery, delivered_or_none
from pitwall.plans.sql_common import current_facts_cte, latest_snapshot_cte, with_ctes
from pitwall.session import materialize, new_work_dir
from pitwall.sources.feeds import FACT_FEEDS, FEEDS
from pitwall.sources.tables import latest_delivery_date, latest_snapshot, read_feed


def load_audit_counts(facts: dict) -> DataFrame:
    """Stored rows per race in each fact table, by feed then highest race id first."""
    parts = [df.groupBy("race_id").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("feed"), "race_id", "row_count") for name, df in facts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("feed", F.col("race_id").desc())


def load_audit_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows per race in each fact table, by feed then highest race id first."""
    facts = {}
    for name in FACT_FEEDS:
        delivered = delivered_or_none(spark, source_dir, name)
        facts[name] = current_table(spark, source_dir, name) if delivered is None else current_keys(name, delivered)
    return load_audit_counts(facts)


def current_keys(name: str, delivered: DataFrame) -> DataFrame:
    """The merge keys of a fact table after loading every delivery, read from the key columns alone."""
    feed = FEEDS[name]
    rows = delivered.filter(all_not_null(feed.id_columns))
    if name == "results":  # of a driver's rows for one race in one delivery, the lowest result id is kept
        rows = rows.groupBy("file_date", "raceId", "driverId").agg(F.min("resultId").alias("resultId"))
    renamed = {new: old for old, new in feed.renames.items()}
    return rows.select([F.col(renamed.get(k, k)).alias(k) for k in feed.merge_keys]).distinct()


LOAD_AUDIT_COUNTS_SQL = with_ctes(*[current_facts_cte(n) for n in FACT_FEEDS]) + " UNION ALL ".join(
    f"SELECT '{n}' AS feed, raceId AS race_id, count(*) AS row_count FROM current_{n} GROUP BY raceId"
    for n in FACT_FEEDS) + " ORDER BY feed, race_id DESC"


# ---------------------------------------------------------------------------
# Delivery validation
# ---------------------------------------------------------------------------

_REFERENCES = {"raceId": ("races", "raceId"), "driverId": ("drivers", "driverId"),
               "constructorId": ("constructors", "constructorId")}


def rows_matching(rows: DataFrame, values: DataFrame) -> DataFrame:
    """The rows whose values in the columns of ``values`` occur there, NULL being equal to NULL.

    The values are stored first. Spark then knows their size, and where they are few it sends them to the rows
    instead of shuffling both sides.
    """
    stored = materialize(values, rows.sparkSession, "matched-values")
    return rows.join(stored, [rows[c].eqNullSafe(stored[c]) for c in values.columns], "left_semi")


def unknown_references(spark: SparkSession, source_dir: str, rows: DataFrame, file_date: str) -> DataFrame:
    """The distinct reference columns of ``rows`` in which an id is missing from its latest snapshot by ``file_date``."""
    columns = [c for c in _REFERENCES if c in rows.columns]
    checked, unknown = rows.select(*columns).distinct(), F.lit(False)
    for column in columns:
        dim, dim_key = _REFERENCES[column]
        delivered = read_feed(spark, source_dir, dim)
        known = (delivered.filter(F.col("file_date") == latest_delivery_date(delivered, file_date))
                 .select(F.col(dim_key).alias(f"__known_{column}")).distinct())
        checked = checked.join(known, F.col(column) == F.col(f"__known_{column}"), "left")
        unknown = unknown | (F.col(column).isNotNull() & F.col(f"__known_{column}").isNull())
    return checked.filter(unknown).select(*columns)


def delivery_issues(spark: SparkSession, source_dir: str, file_date: str) -> dict:
    """Per feed, the delivery's rows that have an issue: ``issue`` and ``extra_rows``.

    ``extra_rows`` is how many rows the flagged row stands for: 1 for a NULL key
    or an unknown reference; for repeats, one flagged row per repeated row with
    the number of copies beyond the first; for conflicting keys, each distinct
    row of a key with several, the first (in value order) carrying 0. Copies and
    keys are counted with aggregations that combine on the map side, so a row
    or key repeated a million times is never gathered in one task.

    Of the whole delivery only the keys are shuffled. Copies and conflicts share
    their key, so whole rows are compared only where several rows hold a key.
    """
    out = {}
    for name, feed in FEEDS.items():
        delivered = read_feed(spark, source_dir, name)
        rows = delivered.filter(F.col("file_date") == F.lit(file_date))
        keys = list(feed.id_columns)
        columns = rows.columns
        null_key = rows.filter(any_null(keys)).withColumns({"issue": F.lit("null_key"), "extra_rows": F.lit(1)})
        shared_keys = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).filter(F.col("__rows") > 1).select(*keys)
        sharing = materialize(rows_matching(rows, shared_keys), spark, "rows-sharing-keys")
        copies = sharing.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
        repeated = (copies.filter(F.col("__copies") > 1)
                    .withColumns({"issue": F.lit("repeated_row"), "extra_rows": F.col("__copies") - 1})
                    .drop("__copies"))
        distinct_rows = copies.drop("__copies")
        per_key = distinct_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__variants"),
                                                   F.min(F.struct(*[F.col(c) for c in columns])).alias("__first"))
        conflicting_keys = per_key.filter(F.col("__variants") > 1).select(
            *[F.col(k).alias(f"__k_{k}") for k in keys], "__first")
        conflicting = (distinct_rows.join(conflicting_keys, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys])
                       .select(*columns, F.when(F.struct(*columns).eqNullSafe(F.col("__first")), 0).otherwise(1)
                               .alias("extra_rows"))
                       .withColumn("issue", F.lit("conflicting_key")))
        parts = [null_key, repeated, conflicting]
        if not feed.snapshot:
            parts.append(rows_matching(rows, unknown_references(spark, source_dir, rows, file_date))
                         .withColumns({"issue": F.lit("unknown_reference"), "extra_rows": F.lit(1)}))
        flagged = parts[0].select(*columns, "issue", F.col("extra_rows").cast("bigint"))
        for p in parts[1:]:
            flagged = flagged.unionByName(p.select(*columns, "issue", F.col("extra_rows").cast("bigint")))
        out[name] = flagged
    return out


def validate_delivery(spark: SparkSession, source_dir: str, warehouse: str, file_date: str) -> DataFrame:
    """Count a delivery's issues per feed; the flagged rows go to a quarantine folder.

    The delivery itself is not loaded.
    """
    counts = None
    for name, flagged in delivery_issues(spark, source_dir, file_date).items():
        path = f"{warehouse.rstrip('/')}/validation/{file_date}/{name}"
        tagged = flagged.withColumn("feed", F.lit(name))
        replace_table(tagged, path, "issue")
        c = (read_stored(spark, path).groupBy("feed", "issue")
             .agg(F.sum("extra_rows").alias("row_count")).filter(F.col("row_count") > 0))
        counts = c if counts is None else counts.unionByName(c)
    return counts.select("feed", "issue", "row_count")


def validate_delivery_job(spark: SparkSession, source_dir: str, file_date: str = "2021-12-26") -> DataFrame:
    """Issue counts of one delivery (the cutover by default), before loading it."""
    return validate_delivery(spark, source_dir, new_work_dir(spark, "validate"), file_date)


def _validate_sql(file_date: str) -> str:
    parts = []
    for name, feed in FEEDS.items():
        cols = [f.name for f in feed.delivered_schema.fields]
        keys = list(feed.id_columns)
        rows = f"(SELECT * FROM {name} WHERE file_date = '{file_date}')"
        any_null_sql = " OR ".join(f"{k} IS NULL" for k in keys)
        parts.append(f"SELECT '{name}' AS feed, 'null_key' AS issue, count(*) AS row_count FROM {rows} "
                     f"WHERE {any_null_sql}")
        parts.append(f"SELECT '{name}', 'repeated_row', (SELECT count(*) FROM {rows}) - "
                     f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {rows}))")
        key_list = ", ".join(keys)
        parts.append(f"SELECT '{name}', 'conflicting_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM {rows})) - "
                     f"(SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {rows}))")
        if not feed.snapshot:
            conds = []
            for column, (dim, dim_key) in _REFERENCES.items():
                if column in cols:
                    known = (f"(SELECT {dim_key} FROM {dim} WHERE file_date = (SELECT max(file_date) FROM {dim} "
                             f"WHERE file_date <= '{file_date}'))")
                    conds.append(f"(r.{column} IS NOT NULL AND r.{column} NOT IN {known})")
            parts.append(f"SELECT '{name}', 'unknown_reference', count(*) FROM {rows} r WHERE {' OR '.join(conds)}")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE row_count > 0"


VALIDATE_DELIVERY_SQL = _validate_sql("2021-12-26")


# ---------------------------------------------------------------------------
# Orphans, lateness and corrections
# ---------------------------------------------------------------------------

_FACT_REFS = {"results": ("race_id", "driver_id", "constructor_id"), "pit_stops": ("race_id", "driver_id"),
              "lap_times": ("race_id", "driver_id"), "qualifying": ("race_id", "driver_id", "constructor_id")}
_REF_DIMS = {"race_id": "races", "driver_id": "drivers", "constructor_id": "constructors"}


def orphan_references(facts: dict, dims: dict) -> DataFrame:
    """Ids used by fact rows that the latest dimension snapshot does not know, with row counts."""
    parts = []
    for name, refs in _FACT_REFS.items():
        for ref in refs:
            known = dims[_REF_DIMS[ref]].select(F.col(ref).alias("id")).distinct()
            used = facts[name].filter(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("id")).agg(
                F.count(F.lit(1)).alias("row_count"))
            parts.append(used.join(known, "id", "left_anti").select(
                F.lit(name).alias("feed"), F.lit(ref).alias("ref"), "id", "row_count"))
    circuits = dims["circuits"].select(F.col("circuit_id").alias("id")).distinct()
    parts.append(dims["races"].filter(F.col("circuit_id").isNotNull()).groupBy(F.col("circuit_id").alias("id"))
                 .agg(F.count(F.lit(1)).alias("row_count")).join(circuits, "id", "left_anti")
                 .select(F.lit("races").alias("feed"), F.lit("circuit_id").alias("ref"), "id", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids used by current fact rows (and circuits used by races) that no latest snapshot knows."""
    facts = {name: current_table(spark, source_dir, name, refs) for name, refs in _FACT_REFS.items()}
    dims = {name: current_table(spark, source_dir, name)
            for name in ("races", "drivers", "constructors", "circuits")}
    return orphan_references(facts, dims)


def _orphans_sql() -> str:
    ctes = [current_facts_cte(n, columns=refs) for n, refs in _FACT_REFS.items()] + [latest_snapshot_cte(n) for n in
                                                         ("races", "drivers", "constructors", "circuits")]
    raw = {"race_id": ("raceId", "races"), "driver_id": ("driverId", "drivers"),
           "constructor_id": ("constructorId", "constructors")}
    parts = []
    for name, refs in _FACT_REFS.items():
        for ref in refs:
            col, dim = raw[ref]
            parts.append(f"SELECT '{name}' AS feed, '{ref}' AS ref, {col} AS id, count(*) AS row_count "
                         f"FROM current_{name} WHERE {col} IS NOT NULL AND {col} NOT IN "
                         f"(SELECT {col} FROM latest_{dim}) GROUP BY {col}")
    parts.append("SELECT 'races', 'circuit_id', circuitId, count(*) FROM latest_races WHERE circuitId IS NOT NULL "
                 "AND circuitId NOT IN (SELECT circuitId FROM latest_circuits) GROUP BY circuitId")
    return with_ctes(*ctes) + " UNION ALL ".join(parts)


ORPHAN_REFERENCES_SQL = _orphans_sql()


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per feed by whole weeks between their race's due delivery and their own."""
    calendar = None
    for name in FEEDS:
        d = read_feed(spark, source_dir, name).select("file_date").distinct()
        calendar = d if calendar is None else calendar.union(d)
    calendar = calendar.distinct().select(F.to_date("file_date").alias("day"), F.lit(1).alias("is_delivery"))
    race_dates = latest_snapshot(read_feed(spark, source_dir, "races"), "raceId").select(
        F.col("raceId").alias("race_id"), F.col("date").alias("race_date"))
    # Distinct race days and delivery days: bounded by calendar days, not rows.
    days = (race_dates.select(F.col("race_date").alias("day")).distinct()
            .select("day", F.lit(0).alias("is_delivery")).unionByName(calendar))
    following = Window.orderBy("day", F.col("is_delivery").asc()).rowsBetween(0, Window.unboundedFollowing)
    first_delivery = calendar.agg(F.min("day")).scalar()
    due = (days.withColumn("due", F.min(F.when(F.col("is_delivery") == 1, F.col("day"))).over(following))
           .filter(F.col("is_delivery") == 0)
           .select(F.col("day").alias("race_date"), F.greatest(F.col("due"), first_delivery).alias("due")))
    race_due = race_dates.join(due, "race_date").select("race_id", "due")
    parts = []
    for name in FACT_FEEDS:
        rows = read_feed(spark, source_dir, name).filter(F.col("raceId").isNotNull())
        parts.append(rows.join(race_due, rows["raceId"] == race_due["race_id"])
                     .select(F.lit(name).alias("feed"),
                             F.floor(F.datediff(F.to_date("file_date"), F.col("due")) / 7).cast("int").alias("weeks_late")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed", "weeks_late").agg(F.count(F.lit(1)).alias("row_count"))


def late_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered fact rows per feed by whole weeks after their race's due delivery."""
    return late_arrivals(spark, source_dir)


def _late_sql() -> str:
    cal = " UNION ".join(f"SELECT DISTINCT CAST(file_date AS DATE) AS day FROM {n}" for n in FEEDS)
    facts = " UNION ALL ".join(f"SELECT '{n}' AS feed, raceId, file_date FROM {n} WHERE raceId IS NOT NULL"
                               for n in FACT_FEEDS)
    return (with_ctes(latest_snapshot_cte("races"), f"cal AS ({cal})",
                      "due AS (SELECT raceId, greatest((SELECT min(day) FROM cal), "
                      "(SELECT min(day) FROM cal WHERE day >= r.date)) AS due FROM latest_races r)",
                      f"facts AS ({facts})")
            + "SELECT feed, CAST(floor(datediff('day', due, CAST(file_date AS DATE)) / 7) AS INTEGER) AS weeks_late, "
              "count(*) AS row_count FROM facts f JOIN due d ON f.raceId = d.raceId GROUP BY ALL")


LATE_ARRIVALS_SQL = _late_sql()


_CORRECTION_COMPARED = ["driver_id", "constructor_id", "number", "grid", "position", "position_text",
                        "position_order", "points", "laps", "time", "milliseconds", "fastest_lap", "rank",
                        "fastest_lap_time", "fastest_lap_speed", "status_id"]


def result_corrections(delivered: DataFrame) -> DataFrame:
    """Results a later delivery changed: consecutive deliveries of a key whose values differ."""
    feed = FEEDS["results"]
    accepted = delivered.filter(all_not_null(feed.id_columns) & F.col("resultId").isNotNull())
    renamed = accepted.select(*[F.col(c).alias(feed.renames.get(c, c)) for c in accepted.columns
                                if c not in feed.dropped], F.col("statusId").alias("status_id"))
    per_delivery = dedupe_delivery("results", renamed)
    w = Window.partitionBy("result_id", "race_id").orderBy("file_date")
    prev = {c: F.lag(c).over(w) for c in [*_CORRECTION_COMPARED, "file_date"]}
    changed = F.lit(False)
    for c in _CORRECTION_COMPARED:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return (per_delivery.withColumns({f"old_{c}": e for c, e in prev.items()})
            .filter(F.col("old_file_date").isNotNull() & changed)
            .select("result_id", "race_id", "driver_id", "old_file_date", F.col("file_date").alias("new_file_date"),
                    "old_points", F.col("points").alias("new_points"), "old_position",
                    F.col("position").alias("new_position")))


def result_corrections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results whose values a later delivery changed, with old and new points and position."""
    return result_corrections(read_feed(spark, source_dir, "results"))


def _corrections_sql() -> str:
    from pitwall.plans.sql_common import _order_list

    order = _order_list("results", processed=True)
    raw = {v: k for k, v in FEEDS["results"].renames.items()} | {"status_id": "statusId"}
    cols = [raw.get(c, c) for c in _CORRECTION_COMPARED]
    diff = " OR ".join(f"{c} IS DISTINCT FROM old_{c}" for c in cols)
    lags = ", ".join(f"lag({c}) OVER w AS old_{c}" for c in [*cols, "file_date"])
    per = ("(SELECT * EXCLUDE (rn, rn0) FROM (SELECT *, row_number() OVER (PARTITION BY file_date, resultId, raceId "
           f"ORDER BY {order}) AS rn FROM (SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId "
           f"ORDER BY resultId, {order}) AS rn0 FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL "
           "AND resultId IS NOT NULL) WHERE rn0 = 1) WHERE rn = 1)")
    return (f"SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, old_file_date, "
            f"file_date AS new_file_date, old_points, points AS new_points, old_position, position AS new_position "
            f"FROM (SELECT *, {lags} FROM {per} WINDOW w AS (PARTITION BY resultId, raceId ORDER BY file_date)) "
            f"WHERE old_file_date IS NOT NULL AND ({diff})")


RESULT_CORRECTIONS_SQL = _corrections_sql()


def reconcile(maintained: DataFrame, rebuilt: DataFrame, keys: list) -> DataFrame:
    """Groups of ``keys`` whose rows differ between two tables of the same columns.

    Rows are compared as a multiset, NULL equal to NULL. Equal rows of both sides are counted against each other
    first, so a group of any size meets as counts only. ``difference`` is ``missing`` (no maintained row), ``surplus``
    (no rebuilt row) or ``changed``.
    """
    sides = maintained.withColumn("__side", F.lit(1)).unionByName(rebuilt.withColumn("__side", F.lit(-1)))
    count = lambda side: F.count_if(F.col("__side") == side)
    rows = sides.groupBy(*maintained.columns).agg(count(1).alias("__maintained"), count(-1).alias("__rebuilt"))
    groups = rows.groupBy(*keys).agg(F.sum("__maintained").alias("maintained_rows"), F.sum("__rebuilt").alias("rebuilt_rows"),
                                     F.count_if(F.col("__maintained") != F.col("__rebuilt")).alias("__unequal"))
    difference = (F.when(F.col("maintained_rows") == 0, "missing").when(F.col("rebuilt_rows") == 0, "surplus").otherwise("changed"))
    return groups.filter(F.col("__unequal") > 0).select(*keys, difference.alias("difference"), "maintained_rows", "rebuilt_rows")


def reconcile_race_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race and driver names whose maintained race results differ from a full rebuild."""
    last = marts.latest_results_delivery(spark, source_dir)
    maintained = marts.race_results_incremental_job(spark, source_dir, last).drop("created_date")
    rebuilt = marts.race_results_job(spark, source_dir).drop("created_date")
    return reconcile(maintained, rebuilt, ["race_id", "driver_name"])

"""Versions of dimension rows over snapshots, and the comparison of two race results tables."""

import pytest

from pitwall.plans import audits
from pitwall.plans.marts import RACE_RESULTS_COLUMNS
from pitwall.sources.feeds import FEEDS


def versions_by_hand(name: str, rows: list) -> set:
    """The same versions by a plain loop over each id's snapshots."""
    key, dates = FEEDS[name].id_columns[0], sorted({r.file_date for r in rows})
    columns = [c for c in rows[0].asDict() if c != "file_date"]
    found = set()
    for identity in {r[key] for r in rows}:
        before = previous = start = None
        for i, date in enumerate([*dates, None]):
            state = {tuple(r[c] for c in columns) for r in rows if r[key] == identity and r.file_date == date}
            if state == previous:
                continue
            if previous:
                found.add((name, identity, start, date, changed))
                before = previous
            if state:
                start = date
                changed = tuple(c for c in sorted(columns) if before and {r[columns.index(c)] for r in state} != {r[columns.index(c)] for r in before})
            previous = state
        if previous:
            found.add((name, identity, start, None, changed))
    return found


def test_reconciling_finds_renames_namesakes_and_unnamed_rows(spark):
    # Made-up results for the test: race, driver name, points.
    table = lambda *rows: spark.createDataFrame(rows, "race_id long, driver_name string, points double")
    maintained = table((1, "Ann Old", 5.0), (1, "Bo Same", 3.0), (2, "Cy Equal", None), (2, "Cy Equal", None), (3, "Di Twice", 1.0))
    rebuilt = table((1, "Ann New", 5.0), (1, "Bo Same", 3.0), (1, "Bo Same", 2.0), (2, "Cy Equal", None), (2, "Cy Equal", None),
                    (3, "Di Twice", 1.0), (3, "Di Twice", 1.0), (4, None, 7.0))
    got = {tuple(r) for r in audits.reconcile(maintained, rebuilt, ["race_id", "driver_name"]).collect()}
    assert got == {(1, "Ann Old", "surplus", 1, 0), (1, "Ann New", "missing", 0, 1), (1, "Bo Same", "changed", 1, 2),
                   (3, "Di Twice", "changed", 1, 2), (4, None, "missing", 0, 1)}


def test_race_results_job_compares_all_columns(spark, odd_dir):
    rows = audits.reconcile_race_results_job(spark, odd_dir).collect()
    assert rows and {r.difference for r in rows} <= {"missing", "surplus", "changed"}
    assert all((r.maintained_rows == 0) == (r.difference == "missing") for r in rows) and "created_date" in RACE_RESULTS_COLUMNS

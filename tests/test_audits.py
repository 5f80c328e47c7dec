"""Load audits against their reference SQL."""

import pytest

from pitwall.plans import audits
from pitwall.sources.feeds import FEEDS
from tests.oracle import assert_matches_sql
from tests.plans import shuffles_above_scans

CASES = [
    (audits.load_audit_counts_job, audits.LOAD_AUDIT_COUNTS_SQL, ["feed", "race_id"]),
    (audits.validate_delivery_job, audits.VALIDATE_DELIVERY_SQL, None),
    (audits.orphan_references_job, audits.ORPHAN_REFERENCES_SQL, None),
    (audits.late_arrivals_job, audits.LATE_ARRIVALS_SQL, None),
    (audits.result_corrections_job, audits.RESULT_CORRECTIONS_SQL, None),
]


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql, order):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), sql, source, ordered_by=order)


def test_validation_shuffles_no_whole_rows_of_the_delivery(spark, small_dir):
    issues = audits.delivery_issues(spark, small_dir, "2021-12-26")
    for name in FEEDS:
        assert set(shuffles_above_scans(issues[name], name)) == {0}

"""Account statements and loan status history against their SQL."""

from __future__ import annotations

import pytest

from layerline.plans import loan_history, statements
from tests.support import assert_same_rows

JOBS = [(statements.account_statements_job, statements.ACCOUNT_STATEMENTS_SQL),
        (loan_history.loan_status_history_job, loan_history.LOAN_STATUS_HISTORY_SQL)]


@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_job_matches_sql(spark, sf01, duck01, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, sf01), duck01.execute(sql).fetchall())
    assert_same_rows(job(spark, odd), duck_odd.execute(sql).fetchall())


def test_a_loan_has_no_gaps_and_one_current_status(spark, odd):
    rows = sorted(tuple(r) for r in loan_history.loan_status_history_job(spark, odd).select(
        "loan_id", "version", "valid_from", "valid_to", "current", "status").collect())
    for (loan, version, _, until, current, status), after in zip(rows, [*rows[1:], (None,) * 6]):
        if after[0] == loan:
            assert (after[1], after[2], current) == (version + 1, until, False) and after[5] != status
        else:
            assert current and until is None

"""Every job with reference SQL returns the same rows as that SQL, on small and on odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from settlekit.plans import history as history_jobs
from settlekit.plans import history_sql
from settlekit.plans import inbox as inbox_jobs
from settlekit.plans import ledger as ledger_jobs
from settlekit.plans import ledger_sql, reports_sql, tables_sql
from settlekit.plans import reports as report_jobs
from settlekit.plans import tables as table_jobs

SQL_MODULES = [ledger_sql, reports_sql, tables_sql, history_sql]
JOB_MODULES = [ledger_jobs, report_jobs, table_jobs, inbox_jobs, history_jobs]


def _pairs():
    out = []
    for sql_mod in SQL_MODULES:
        for const in sorted(dir(sql_mod)):
            if not const.endswith("_SQL"):
                continue
            name = const[: -len("_SQL")].lower()
            job = next((getattr(m, name) for m in JOB_MODULES if hasattr(m, name)), None)
            if job is not None:
                out.append((name, job, getattr(sql_mod, const)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql, name)

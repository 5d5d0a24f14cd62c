"""Each batch report equals its DuckDB statement on the same tables."""

import pytest

from event_tiers.plans import log_reports, log_reports_sql, silver_reports, silver_reports_sql
from tests.compare import check

CASES = [(n, getattr(log_reports, n), s) for n, s in log_reports_sql.BY_QUERY.items()] + [
    (n, getattr(silver_reports, n), s)
    for n, s in silver_reports_sql.BY_QUERY.items()
    if hasattr(silver_reports, n)
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_dir, name, job, sql):
    check(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    check(job(spark, odd_dir), odd_dir, sql)

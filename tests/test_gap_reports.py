import pytest

from spreadscan.plans import gap_reports, gap_reports_sql
from tests.compare import assert_matches_sql

CASES = [(gap_reports.gap_closing, gap_reports_sql.GAP_CLOSING_SQL), (gap_reports.implied_fx_rates, gap_reports_sql.IMPLIED_FX_RATES_SQL)]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, odd_dir, odd_duck, job, query):
    assert_matches_sql(job(spark, data_dir), duck, query)
    assert_matches_sql(job(spark, odd_dir), odd_duck, query)

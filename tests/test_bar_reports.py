import pytest

from spreadscan.plans import api_pages, bar_reports, transport
from spreadscan.plans import bar_reports_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    (bar_reports.period_extremes, sql.PERIOD_EXTREMES_SQL),
    (bar_reports.period_averages, sql.PERIOD_AVERAGES_SQL),
    (bar_reports.period_spread, sql.PERIOD_SPREAD_SQL),
    (bar_reports.arbitrage_batch, sql.ARBITRAGE_BATCH_SQL),
    (bar_reports.conform_eod, sql.CONFORM_EOD_SQL),
    (bar_reports.intraday_volume_increments, sql.INTRADAY_VOLUME_INCREMENTS_SQL),
    (bar_reports.eod_intraday_reconcile, sql.EOD_INTRADAY_RECONCILE_SQL),
    (bar_reports.cross_listed_symbols, sql.CROSS_LISTED_SYMBOLS_SQL),
    (api_pages.lookback_window, sql.LOOKBACK_WINDOW_SQL),
    (api_pages.request_grid, sql.REQUEST_GRID_SQL),
    (api_pages.trade_filter, sql.TRADE_FILTER_SQL),
    (api_pages.response_rejects, sql.RESPONSE_REJECTS_SQL),
    (api_pages.page_plan, sql.PAGE_PLAN_SQL),
    (api_pages.missing_pages, sql.MISSING_PAGES_SQL),
    (api_pages.request_coverage, sql.REQUEST_COVERAGE_SQL),
    (transport.price_message, sql.PRICE_MESSAGE_SQL),
    (transport.result_writer, sql.RESULT_WRITER_SQL),
    (transport.topic_scan, sql.TOPIC_SCAN_SQL),
    (transport.row_count, sql.ROW_COUNT_SQL),
    (transport.preview, sql.PREVIEW_SQL),
    (transport.lake_scan, sql.LAKE_SCAN_SQL),
    (transport.jdbc_scan, sql.JDBC_SCAN_SQL),
    (transport.jdbc_keyed_merge, sql.JDBC_KEYED_MERGE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, query):
    assert_matches_sql(job(spark, data_dir), duck, query, rel=1e-6)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, job, query):
    assert_matches_sql(job(spark, odd_dir), odd_duck, query, rel=1e-6)

import pytest

from spreadscan.plans import api_pages, bar_reports, loaders, transport
from spreadscan.plans import pages_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    (api_pages.eod_flatten, sql.EOD_FLATTEN_SQL),
    (api_pages.intraday_flatten, sql.INTRADAY_FLATTEN_SQL),
    (api_pages.ticker_flatten, sql.TICKER_FLATTEN_SQL),
    (loaders.market_data_loader, sql.MARKET_DATA_LOADER_SQL),
    (loaders.api_to_db_loader, sql.API_TO_DB_LOADER_SQL),
    (transport.json_decode, sql.JSON_DECODE_SQL),
    (transport.arbitrage_message, sql.ARBITRAGE_MESSAGE_SQL),
    (bar_reports.exchange_dictionary_check, sql.EXCHANGE_DICTIONARY_CHECK_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, data_dir, duck, odd_dir, odd_duck, job, query, which):
    d, con = (data_dir, duck) if which == "sf" else (odd_dir, odd_duck)
    assert_matches_sql(job(spark, d), con, query, rel=1e-6)


MORE = [
    (transport.jdbc_append, sql.JDBC_APPEND_SQL),
    (transport.union_of_daily_batches, sql.UNION_BATCHES_SQL),
    (transport.transfer, sql.TRANSFER_SQL),
    (transport.lake_write, sql.LAKE_WRITE_SQL),
    (loaders.raw_json_archive, sql.RAW_JSON_ARCHIVE_SQL),
    (api_pages.index_flatten, sql.INDEX_FLATTEN_SQL),
    (api_pages.exchange_flatten, sql.EXCHANGE_FLATTEN_SQL),
    (loaders.intraday_lake_load, sql.INTRADAY_LAKE_LOAD_SQL),
    (bar_reports.intraday_session_check, sql.INTRADAY_SESSION_CHECK_SQL),
    (transport.topic_readback, sql.TOPIC_READBACK_SQL),
]


@pytest.mark.parametrize("job,query", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_more_match_reference_sql(spark, data_dir, duck, odd_dir, odd_duck, job, query, which):
    d, con = (data_dir, duck) if which == "sf" else (odd_dir, odd_duck)
    assert_matches_sql(job(spark, d), con, query, rel=1e-6)


@pytest.mark.parametrize("job,query", [(bar_reports.exchange_currency_csv, sql.EXCHANGE_CURRENCY_CSV_SQL),
                                       (bar_reports.fx_rate_csv, sql.FX_RATE_CSV_SQL)])
def test_lookup_loaders(spark, data_dir, duck, job, query):
    assert_matches_sql(job(spark, data_dir), duck, query, rel=1e-6)


def test_conflicting_lookup_rows_fail(spark, odd_dir):
    from spreadscan.operators.dictionary import clean_exchange_currencies

    with pytest.raises(Exception, match="conflicting rate rows for CHF"):
        bar_reports.fx_rate_csv(spark, odd_dir).collect()
    # made up for the test: one MIC with two currencies, one padded duplicate
    raw = spark.createDataFrame([(" XA", "X", "USD"), ("XA ", "X", "USD"), ("XB", "Y", "EUR"), ("XB", "Y", "CHF")],
                                "mic string, country string, currency string")
    with pytest.raises(Exception, match="conflicting exchange currency rows for XB"):
        clean_exchange_currencies(raw).collect()
    assert clean_exchange_currencies(raw.where("mic <> 'XB'")).count() == 1


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_load_reconcile(spark, data_dir, duck, odd_dir, odd_duck, which):
    d, con = (data_dir, duck) if which == "sf" else (odd_dir, odd_duck)
    assert_matches_sql(loaders.load_reconcile(spark, d), con, sql.LOAD_RECONCILE_SQL, rel=1e-6)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_dictionary_refresh(spark, data_dir, duck, odd_dir, odd_duck, which):
    d, con = (data_dir, duck) if which == "sf" else (odd_dir, odd_duck)
    assert_matches_sql(bar_reports.dictionary_refresh(spark, d), con, sql.DICTIONARY_REFRESH_SQL)

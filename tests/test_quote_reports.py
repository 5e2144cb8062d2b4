import pytest

from spreadscan.plans import quote_reports as qr
from spreadscan.plans import quote_reports_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    ("price_spread", sql.PRICE_SPREAD_SQL),
    ("spread_filter", sql.SPREAD_FILTER_SQL),
    ("cross_exchange_match", sql.CROSS_EXCHANGE_MATCH_SQL),
    ("multi_pair_match", sql.MULTI_PAIR_MATCH_SQL),
    ("daily_spread_summary", sql.DAILY_SPREAD_SUMMARY_SQL),
    ("top_spreads", sql.TOP_SPREADS_SQL),
    ("arbitrage_episodes", sql.ARBITRAGE_EPISODES_SQL),
    ("interval_bars", sql.INTERVAL_BARS_SQL),
    ("exchange_activity", sql.EXCHANGE_ACTIVITY_SQL),
    ("quote_snapshot", sql.QUOTE_SNAPSHOT_SQL),
    ("currency_enrich", sql.CURRENCY_ENRICH_SQL),
    ("fx_enrich", sql.FX_ENRICH_SQL),
    ("price_normalize", sql.PRICE_NORMALIZE_SQL),
    ("rejected_quotes", sql.REJECTED_QUOTES_SQL),
    ("feed_dedupe", sql.FEED_DEDUPE_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, name, query):
    df = getattr(qr, name)(spark, data_dir)
    assert_matches_sql(df, duck, query, rel=1e-6)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, name, query):
    df = getattr(qr, name)(spark, odd_dir)
    assert_matches_sql(df, odd_duck, query, rel=1e-6)


def test_spread_alerts(spark, data_dir, duck):
    assert_matches_sql(qr.spread_alerts(spark, data_dir), duck, sql.SPREAD_ALERTS_SQL, rel=1e-6)

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spreadscan.operators import pages as P
from spreadscan.operators import requests as R
from spreadscan.plans.api_pages import flatten_eod, flatten_exchanges

PAGE_COLS = ("response_id bigint, request_id bigint, dataset string, exchange string, symbol string, "
             "page_offset bigint, page_limit bigint, http_status int, body string")


def pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_COLS).withColumn("fetched_at", F.current_timestamp())


def env(total, count, data="[]", limit=1000):
    return '{"pagination":{"limit":%d,"offset":0,"count":%d,"total":%d},"data":%s}' % (limit, count, total, data)


BAR = ('{"open":1.0,"high":2.0,"low":0.5,"close":1.5,"volume":10.0,"adj_high":null,"adj_low":null,'
       '"adj_close":1.5,"adj_open":null,"adj_volume":null,"split_factor":1.0,"dividend":0.0,'
       '"symbol":"AB.C","exchange":"XNAS","date":"2024-01-02T00:00:00+0000"}')


def test_page_reasons_in_order(spark):
    # made up for the test: error, cut-off, joined and mis-counted bodies
    rows = [
        (1, 9, "eod", "XNAS", "A", 0, 1000, None, None),
        (2, 9, "eod", "XNAS", "A", 0, 1000, 429, '{"error":{"code":"rate_limit_reached"}}'),
        (3, 9, "eod", "XNAS", "A", 0, 1000, 200, '{"pagination":{"limit":1000'),
        (4, None, "exchanges", None, None, 0, 1000, 200, '{"mic":"XNAS"},{"mic":"XLON"}'),
        (5, None, "exchanges", None, None, 0, 1000, 200, '{"pagination":{"count":1},"data":{[{"mic":"X"}]}}'),
        (6, 9, "eod", "XNAS", "A", 0, 1000, 200, '{"error":{"code":"x"}}'),
        (7, 9, "eod", "XNAS", "A", 0, 1000, 200, env(5, 3, "[" + BAR + "]")),
        (8, 9, "eod", "XNAS", "A", 0, 1000, 200, "{\n  \"pagination\": {\"limit\": 1000, \"offset\": 0,"
                                                  " \"count\": 1, \"total\": 1},\n  \"data\": [\n" + BAR + "\n]\n}"),
    ]
    got = {r.response_id: r.reason for r in P.response_rejects(pages(spark, rows)).collect()}
    assert got == {1: "no_response", 2: "http_error", 3: "invalid_json", 4: "invalid_json", 5: "invalid_json",
                   6: "no_envelope", 7: "count_mismatch"}


def test_flatten_keeps_nulls_positions_and_dots(spark):
    rows = [(8, 9, "eod", "XNAS", "A", 0, 1000, 200, env(2, 2, "[" + BAR + "," + BAR.replace('"open":1.0', '"open":null') + "]"))]
    ok, bad = flatten_eod(pages(spark, rows))
    r = ok.collect()
    assert [(x.position, x.symbol, x.adj_high, x.adj_close) for x in r] == [(0, "AB.C", None, 1.5)]
    assert [(x.response_id, x.position, x.reason) for x in bad.collect()] == [(8, 1, "missing_open")]


def test_exchange_pages_flag_count_mismatch(spark):
    data = '[{"name":"Zürich Börse","mic":"XZUR","timezone":null,"currency":{"code":"CHF","symbol":"Fr","name":"Franc"}}]'
    rows = [(1, None, "exchanges", None, None, 0, 1000, 200, env(2, 2, data))]
    r = flatten_exchanges(pages(spark, rows))[0].collect()[0]
    assert (r.name, r.mic, r.tz_name, r.currency_code, r.count_mismatch) == ("Zürich Börse", "XZUR", None, "CHF", True)


@pytest.mark.parametrize("total,n", [(0, 0), (1, 1), (1000, 1), (1001, 2)])
def test_page_plan_counts(spark, total, n):
    rows = [(1, 9, "eod", "XNAS", "A", 0, 1000, 200, env(total, min(total, 1000)))]
    plan = P.page_plan(pages(spark, rows)).collect()
    assert len(plan) == n
    assert [r.page_offset for r in plan] == list(range(0, total, 1000))
    assert all(r.fetched == (r.page_offset == 0) for r in plan)


def test_page_cap_is_an_error(spark):
    rows = [(1, 9, "eod", "XNAS", "A", 0, 1, 200, env(10_000, 1, limit=1))]
    with pytest.raises(Exception, match="more than 9999 pages"):
        P.page_plan(pages(spark, rows)).collect()


def test_missing_pages_matches_null_coordinates(spark):
    rows = [
        (1, None, "tickers", "XNAS", None, 0, 1000, 200, env(2500, 1000)),
        (2, None, "tickers", "XNAS", None, 1000, 1000, 200, env(2500, 1000)),
    ]
    got = [r.page_offset for r in P.missing_pages(pages(spark, rows)).collect()]
    assert got == [2000]


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, dataset string, exchanges_list string, tickers_list string,"
                                       " autodate string, autodate_n string, tradedate_list string, interval string,"
                                       " as_of date")


def test_lookback_modes(spark):
    d = dt.date(2024, 3, 8)
    rows = [
        (1, "eod", "XNAS", "A", "T-n", " 10 ", "2024-01-01", None, d),
        (2, "eod", "XNAS", "A", "list", "x", "2024-03-05, ,2024-03-01,bad,", None, d),
        (3, "eod", "XNAS", "A", "T-n", "ten", "", None, d),
        (4, "eod", "XNAS", "A", "list", "1", "bad", None, d),
        (5, "eod", "XNAS", "A", "weekly", "1", "2024-03-01", None, d),
    ]
    got = {r.request_id: (r.date_from, r.date_to, r.valid) for r in R.lookback(_requests(spark, rows)).collect()}
    assert got == {1: (dt.date(2024, 2, 27), d, True), 2: (dt.date(2024, 3, 1), dt.date(2024, 3, 5), True),
                   3: (None, None, False), 4: (None, None, False), 5: (None, None, False)}


def test_grid_cleans_lists(spark):
    rows = [(1, "eod", " xnas,XLON,", "ab.c, AB.C, d,", "T-n", "1", "", None, dt.date(2024, 3, 8)),
            (2, "eod", "", "A", "T-n", "1", "", None, dt.date(2024, 3, 8))]
    got = sorted((r.request_id, r.exchange, r.symbol) for r in R.grid(_requests(spark, rows)).collect())
    assert got == [(1, "XLON", "AB.C"), (1, "XLON", "D"), (1, "XNAS", "AB.C"), (1, "XNAS", "D")]


def test_reject_frames_name_the_reason(spark, odd_dir):
    from spreadscan.plans import api_pages, bar_reports, quote_reports, transport

    eod_bad = {r.reason for r in api_pages.eod_flatten_rejects(spark, odd_dir).collect()}
    assert eod_bad and eod_bad <= {"no_response", "http_error", "invalid_json", "no_envelope", "bad_date"} | {
        f"missing_{f}" for f in ("open", "high", "low", "close", "volume", "split_factor", "dividend",
                                 "symbol", "exchange", "date")}
    missing = bar_reports.conform_eod_rejects(spark, odd_dir)
    assert missing.where("missing_field is null").count() == 0 and missing.count() > 0
    bad_json = transport.json_decode_rejects(spark, odd_dir)
    assert bad_json.count() > 0 and {r.reason for r in bad_json.collect()} <= {"not_json_object", "not_utf8"}
    rejected = quote_reports.price_normalize_rejects(spark, odd_dir)
    assert {r.reason for r in rejected.collect()} <= {"no_currency", "no_rate"}


def test_with_rate_keeps_zero_rates(spark):
    from spreadscan.operators.enrich import rate_lookup, with_rate

    quotes = spark.createDataFrame([("XTRB", "ZAR"), ("XKRN", "USD"), ("XQQQ", None)], "exchange string, currency string")
    rates = rate_lookup(spark.createDataFrame([("ZAR", 0.0), ("USD", 79.879767)], "currency string, rate double"))
    got = {r.exchange: (None if r.rate is None else float(r.rate)) for r in with_rate(quotes, rates).collect()}
    assert got == {"XTRB": 0.0, "XKRN": 79.879767, "XQQQ": None}

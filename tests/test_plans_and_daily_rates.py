"""Fetch plans, dictionary refreshes, reports at each day's own rates, and the job behind the result topic."""

import datetime as dt

import pytest

from spreadscan.operators.dictionary import refresh_exchanges
from spreadscan.operators.requests import fetch_plan
from spreadscan.operators.spreads import review
from spreadscan.plans import api_pages, bar_reports, quote_reports, transport
from spreadscan.plans import bar_reports_sql as bars_sql
from spreadscan.plans import quote_reports_sql as quotes_sql
from spreadscan.sources import tables, topics
from tests.compare import assert_matches_sql

CASES = [
    (api_pages.fetch_plan, bars_sql.FETCH_PLAN_SQL),
    (bar_reports.lake_period_report, bars_sql.LAKE_PERIOD_REPORT_SQL),
    (quote_reports.arbitrage_potential, quotes_sql.ARBITRAGE_POTENTIAL_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, query):
    assert_matches_sql(job(spark, data_dir), duck, query, rel=1e-9)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, job, query):
    assert_matches_sql(job(spark, odd_dir), odd_duck, query, rel=1e-9)


def test_a_fetch_spans_a_weekend_but_no_stored_day(spark):
    day = dt.date(2024, 3, 1)  # a Friday
    wanted = spark.createDataFrame([("XNAS", "AAA", day, day + dt.timedelta(7)), ("XNAS", "AAA", day, day)],
                                   "exchange string, symbol string, date_from date, date_to date")
    bars = spark.createDataFrame([("XNAS", "AAA", "2024-03-06T00:00:00+0000"), ("XNAS", "AAA", "soon")],
                                 "exchange string, symbol string, date string")
    got = sorted((str(r.date_from), str(r.date_to), r.n_days) for r in fetch_plan(wanted, bars).collect())
    assert got == [("2024-03-01", "2024-03-05", 3), ("2024-03-07", "2024-03-08", 2)]


def test_a_fetched_exchange_replaces_the_stored_one_as_a_whole(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/exchanges.parquet")
    fetched, _ = api_pages.flatten_exchanges(spark.read.parquet(f"{data_dir}/api_responses.parquet"))
    once = {r.mic: r for r in refresh_exchanges(stored, fetched).collect()}
    mics = {r.mic for r in stored.collect()} | {r.mic for r in fetched.collect()}
    assert set(once) == mics - {None}
    latest = {}
    for r in fetched.where("mic IS NOT NULL").collect():
        rank = (r.fetched_at, r.response_id, -r.position)
        latest[r.mic] = max(latest.get(r.mic, (rank, r)), (rank, r), key=lambda x: x[0])
    assert {m for m, r in once.items() if r.source == "fetched"} == set(latest)
    assert all(once[m][c] == r[c] for m, (_, r) in latest.items() for c in ("name", "website", "tz_name", "currency_code"))


def test_review_names_every_outcome(spark):
    at = dt.datetime(2024, 3, 5, 10)
    schema = "symbol string, window_start timestamp, pct double"
    live = spark.createDataFrame([("A", at, 1.0), ("B", at, 1.0), ("C", at, -1.0)], schema)
    later = spark.createDataFrame([("A", at, 0.5), ("B", at, -0.5), ("D", at, 2.0)], schema)
    assert {r.symbol: r.outcome for r in review(live, later).collect()} == {
        "A": "confirmed", "B": "reversed", "C": "vanished", "D": "missed"}


def test_result_job_goes_on_after_a_restart(spark, tmp_path):
    def send(*values):
        rows = spark.createDataFrame([("arb.results", "k", v) for v in values], "topic string, key string, value string")
        topics.write_topics(rows, f"{tmp_path}/store")

    table, rejects = (tables.TableTarget(path=f"{tmp_path}/{name}") for name in ("table", "rejects"))

    def run():
        transport.stream_results(spark, f"{tmp_path}/store", f"{tmp_path}/checkpoint", table, rejects)
        return (sorted((r.ticker, r.batch_id) for r in tables.read(spark, table).collect()),
                [r.value for r in tables.read(spark, rejects).collect()])

    # Made up for the test: two results, a malformed one, then a newer copy of the first.
    send("d1,AAA,X/Y,1/2,3,1", "d1,BBB,X/Y,1/2,3,1", "d1,CCC")
    assert run() == ([("AAA", "1"), ("BBB", "1")], ["d1,CCC"])
    send("d1,AAA,X/Y,1/2,4,2")
    assert run() == run() == ([("AAA", "2"), ("BBB", "1")], ["d1,CCC"])

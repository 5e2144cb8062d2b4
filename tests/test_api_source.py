"""The REST source with a made-up fetch function: pages are served from memory."""

import json

from pyspark.sql import functions as F

from spreadscan.session import work_dir
from spreadscan.sources import api
from spreadscan.sources.tables import _merge_sql


def fake_fetch(endpoint, params):
    # made up for the test: an API holding 2,500 EOD rows for one symbol, 1,000 per page
    if params.get("symbols") == "GONE":
        return 429, '{"error":{"code":"rate_limit_reached"}}'
    total, limit, offset = 2500, params["limit"], params["offset"]
    rows = [{"open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0, "volume": float(i), "adj_high": None,
             "adj_low": None, "adj_close": 1.0, "adj_open": None, "adj_volume": None, "split_factor": 1.0,
             "dividend": 0.0, "symbol": params["symbols"], "exchange": params["exchange"],
             "date": "2024-01-02T00:00:00+0000"} for i in range(offset, min(offset + limit, total))]
    return 200, json.dumps({"pagination": {"limit": limit, "offset": offset, "count": len(rows), "total": total},
                            "data": rows})


def _first_pages(spark):
    return spark.createDataFrame(
        [(1, "eod", "XNAS", "ABC", "2024-01-01", "2024-01-31", None, 0, 1000),
         (1, "eod", "XNAS", "GONE", "2024-01-01", "2024-01-31", None, 0, 1000)],
        "request_id bigint, dataset string, exchange string, symbol string, date_from string, date_to string, "
        "interval string, page_offset bigint, page_limit bigint")


def test_fetch_pages_calls_once_per_request(spark):
    got = api.fetch_pages(_first_pages(spark), fake_fetch, partitions=2).collect()
    assert sorted((r.symbol, r.http_status) for r in got) == [("ABC", 200), ("GONE", 429)]
    assert len({r.response_id for r in got}) == 2


def test_paged_fetch_gets_every_page(spark):
    pages = api.paged_fetch(_first_pages(spark), lambda r: api.fetch_pages(r, fake_fetch),
                            work_dir(spark, "t-api"))
    ok = pages.where("http_status = 200").select("page_offset").collect()
    assert sorted(r.page_offset for r in ok) == [0, 1000, 2000]
    from spreadscan.plans.api_pages import flatten_eod

    rows = flatten_eod(pages)[0]
    assert rows.count() == 2500
    assert rows.select(F.min("volume"), F.max("volume")).first() == (0.0, 2499.0)


def test_paged_fetch_retries_first_pages_and_keeps_what_it_holds(spark):
    path, asked = work_dir(spark, "t-api-retry"), []

    def fetcher(fails):
        def run(requests):
            asked.append(sorted((r.symbol, r.page_offset) for r in requests.collect()))
            ok = requests.where(~F.col("symbol").isin(fails))
            return api.fetch_pages(ok, fake_fetch)
        return run

    first = _first_pages(spark).replace("GONE", "LATER")
    pages = api.paged_fetch(first, fetcher(["LATER"]), path)
    assert [(r.symbol, r.page_offset) for r in api.incomplete_requests(first, pages).collect()] == [("LATER", 0)]
    asked.clear()
    pages = api.paged_fetch(first, fetcher([]), path)
    assert api.incomplete_requests(first, pages).isEmpty()
    assert asked == [[("LATER", 0)], [("LATER", 1000), ("LATER", 2000)]]


def test_merge_statement():
    sql = _merge_sql("bars", "bars_stage", ["date", "symbol", "close", "loaded_at"], ["date", "symbol"], ["loaded_at"])
    assert sql == ("MERGE INTO bars t USING bars_stage s ON (t.date = s.date OR (t.date IS NULL AND s.date IS NULL)) "
                   "AND (t.symbol = s.symbol OR (t.symbol IS NULL AND s.symbol IS NULL)) "
                   "WHEN MATCHED AND (s.loaded_at > t.loaded_at OR (t.loaded_at IS NULL AND s.loaded_at IS NOT NULL) OR "
                   "((s.loaded_at = t.loaded_at OR (s.loaded_at IS NULL AND t.loaded_at IS NULL)) AND 1 = 1)) THEN UPDATE SET "
                   "close = s.close, loaded_at = s.loaded_at "
                   "WHEN NOT MATCHED THEN INSERT (date, symbol, close, loaded_at) "
                   "VALUES (s.date, s.symbol, s.close, s.loaded_at)")


def test_merge_takes_the_row_that_is_not_older(spark):
    import itertools

    from spreadscan.sources.tables import _not_older

    values = list(itertools.product([None, 1, 2], [None, 1, 2]))
    pairs = spark.createDataFrame([(s, t) for s in values for t in values],
                                  "s struct<a int, b int>, t struct<a int, b int>")

    def rank(row, sign):  # nulls are lowest either way
        return [(v is not None, f * (v or 0)) for v, f in zip(row, (1, sign))]

    for order, sign in ((["a", "b"], 1), (["a", "-b"], -1)):
        for s, t, wins in pairs.selectExpr("s", "t", f"coalesce({_not_older(order)}, false)").collect():
            assert wins == (rank(s, sign) >= rank(t, sign)), (s, t)

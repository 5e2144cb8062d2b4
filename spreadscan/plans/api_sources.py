"""Fetching from the market-data REST API.

A *fetcher* maps a frame of page requests (``sources.api.REQUEST_COLUMNS``) to a
frame of responses shaped like ``api_responses``; ``api.fetch_pages`` with
``api.http_fetch`` is the live one. The jobs plan first pages from the load
requests, fetch every page through :func:`spreadscan.sources.api.paged_fetch`
(archiving each round), and flatten the archived pages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscan.operators import requests as R
from spreadscan.plans.api_pages import flatten_eod, flatten_exchanges, flatten_intraday, flatten_tickers
from spreadscan.sources import api


def grid_requests(load_requests: DataFrame, dataset: str) -> DataFrame:
    return api.first_page_requests(R.grid(load_requests.where(F.col("dataset") == dataset)).where("valid"))


def fetch_eod(load_requests: DataFrame, fetcher, archive_path: str) -> DataFrame:
    """EOD bars for every requested exchange, symbol and date range."""
    pages = api.paged_fetch(grid_requests(load_requests, "eod"), fetcher, archive_path)
    return flatten_eod(pages)[0]


def fetch_intraday(load_requests: DataFrame, fetcher, archive_path: str) -> DataFrame:
    """Intraday bars at each request's interval."""
    pages = api.paged_fetch(grid_requests(load_requests, "intraday"), fetcher, archive_path)
    return flatten_intraday(pages)[0]


def dictionary_request(spark, dataset: str, exchanges: DataFrame | None = None) -> DataFrame:
    """First-page requests for a dictionary: one for exchanges, one per MIC for tickers."""
    limit = api.DEFAULT_PAGE_LIMIT[dataset]
    if exchanges is None:
        base = spark.range(1).select(F.lit(None).cast("string").alias("exchange"))
    else:
        base = exchanges.select(F.trim(F.col("mic")).alias("exchange")).where("exchange is not null").distinct()
    return base.select(
        F.lit(None).cast("long").alias("request_id"), F.lit(dataset).alias("dataset"), "exchange",
        F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("string").alias("date_from"),
        F.lit(None).cast("string").alias("date_to"), F.lit(None).cast("string").alias("interval"),
        F.lit(0).cast("long").alias("page_offset"), F.lit(limit).cast("long").alias("page_limit"),
    )


def fetch_exchanges(spark, fetcher, archive_path: str) -> DataFrame:
    pages = api.paged_fetch(dictionary_request(spark, "exchanges"), fetcher, archive_path)
    return flatten_exchanges(pages)[0]


def fetch_tickers(exchanges: DataFrame, fetcher, archive_path: str) -> DataFrame:
    pages = api.paged_fetch(dictionary_request(exchanges.sparkSession, "tickers", exchanges), fetcher, archive_path)
    return flatten_tickers(pages)[0]

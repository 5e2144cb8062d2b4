"""The market-data REST API as a Spark source.

Requests are rows; executors call the API in parallel (``mapInPandas``), so the
partition count bounds concurrency against the provider's rate limit. Each call
returns one page as a row shaped like the stored ``api_responses`` table, error
pages included, so the page checks and flatteners apply unchanged.

A fetch is a function ``fetch(url, params) -> (http_status, body)``. The default
uses ``urllib`` with a timeout and bounded retries on HTTP 429 and 5xx. The
access key comes from an environment variable on the executors and is never
stored in a column.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timezone
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscan.sources.archive import ARCHIVE_SCHEMA

ENDPOINTS = {"eod": "eod", "intraday": "intraday", "index": "eod", "exchanges": "exchanges", "tickers": "tickers"}
DEFAULT_PAGE_LIMIT = {"eod": 1000, "intraday": 100, "index": 1000, "exchanges": 1000, "tickers": 1000}
REQUEST_COLUMNS = ["request_id", "dataset", "exchange", "symbol", "date_from", "date_to", "interval",
                   "page_offset", "page_limit"]


def http_fetch(base_url: str, key_env: str = "MARKET_API_KEY", timeout: float = 30.0, retries: int = 3):
    """A fetch function calling ``{base_url}/{endpoint}`` over HTTP."""

    def fetch(endpoint: str, params: dict) -> tuple[int | None, str | None]:
        q = {k: v for k, v in params.items() if v is not None}
        key = os.environ.get(key_env)
        if key:
            q["access_key"] = key
        url = f"{base_url.rstrip('/')}/{endpoint}?{urllib.parse.urlencode(q)}"
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as r:
                    return r.status, r.read().decode("utf-8")
            except urllib.error.HTTPError as e:
                body = e.read().decode("utf-8", "replace")
                if e.code not in (429, 500, 502, 503, 504) or attempt == retries:
                    return e.code, body
            except (urllib.error.URLError, TimeoutError):
                if attempt == retries:
                    return None, None
            time.sleep(min(2 ** attempt, 30))
        return None, None

    return fetch


def request_params(row: dict) -> tuple[str, dict]:
    """Endpoint and query parameters of one page request."""
    ds = row["dataset"]
    p = {"limit": row["page_limit"], "offset": row["page_offset"]}
    if ds in ("eod", "intraday", "index"):
        p.update(symbols=row["symbol"], exchange=row["exchange"], date_from=row["date_from"], date_to=row["date_to"])
        if ds == "intraday":
            p["interval"] = row["interval"]
    elif ds == "tickers":
        p["exchange"] = row["exchange"]
    return ENDPOINTS[ds], p


def _response_id(endpoint: str, params: dict, when: datetime) -> int:
    text = json.dumps([endpoint, params, when.isoformat()], sort_keys=True, default=str)
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big") & 0x7FFFFFFFFFFFFFFF


def fetch_pages(page_requests: DataFrame, fetch, partitions: int | None = None) -> DataFrame:
    """Call the API once per request row; one response row per call.

    ``page_requests`` carries REQUEST_COLUMNS. ``response_id`` is derived from the
    request coordinates and the fetch time.
    """

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                endpoint, params = request_params(row)
                status, body = fetch(endpoint, params)
                now = datetime.now(timezone.utc)
                out.append({**row, "fetched_at": pd.Timestamp(now).tz_convert(None),
                            "http_status": status, "body": body,
                            "response_id": _response_id(endpoint, params, now)})
            yield pd.DataFrame(out, columns=[f.name for f in ARCHIVE_SCHEMA.fields])

    reqs = page_requests.select(*REQUEST_COLUMNS)
    if partitions:
        reqs = reqs.repartition(partitions)
    return reqs.mapInPandas(run, ARCHIVE_SCHEMA)


def first_page_requests(grid: DataFrame, page_limit: dict | None = None) -> DataFrame:
    """Page-0 requests for every (request, exchange, symbol) of a request grid."""
    limits = {**DEFAULT_PAGE_LIMIT, **(page_limit or {})}
    lim = F.coalesce(*[F.when(F.col("dataset") == k, F.lit(v)) for k, v in limits.items()], F.lit(1000))
    return grid.select(
        "request_id", "dataset", "exchange", "symbol",
        F.date_format("date_from", "yyyy-MM-dd").alias("date_from"),
        F.date_format("date_to", "yyyy-MM-dd").alias("date_to"),
        "interval", F.lit(0).cast("long").alias("page_offset"), lim.cast("long").alias("page_limit"),
    )


PAGE_KEY = [c for c in REQUEST_COLUMNS if c != "page_limit"]


def incomplete_requests(page_requests: DataFrame, archived: DataFrame) -> DataFrame:
    """Pages that are wanted but not held: requested first pages without a successful copy, and the
    offsets that successful first pages announce."""
    from spreadscan.operators.pages import missing_pages

    held = archived.where(F.col("http_status") == 200).select(*[F.col(c).alias(f"_{c}") for c in PAGE_KEY]).distinct()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAGE_KEY])
    first = page_requests.select(*REQUEST_COLUMNS).join(held, same, "left_anti")
    key = ["request_id", "dataset", "exchange", "symbol"]
    known = page_requests.select(*[F.col(c).alias(f"_{c}") for c in key], "date_from", "date_to", "interval") \
        .dropDuplicates([f"_{c}" for c in key])
    more = missing_pages(archived)
    later = more.join(known, reduce(and_, [more[c].eqNullSafe(known[f"_{c}"]) for c in key])).select(*REQUEST_COLUMNS)
    return first.unionByName(later).dropDuplicates(PAGE_KEY)


def paged_fetch(page_requests: DataFrame, fetcher, archive_path: str) -> DataFrame:
    """Fetch first pages, plan the remaining offsets from their totals, and fetch on until every
    request is complete or a round brings no page that wasn't held.

    ``fetcher`` maps a frame of page requests to a frame of responses (for example
    ``lambda r: fetch_pages(r, http_fetch(url))``). Every round is archived before it is used, and
    only pages without a successful copy in the archive are asked for, so neither a retry nor
    a later run spends requests on pages already held. Returns all archived pages;
    :func:`incomplete_requests` lists what is still missing.
    """
    from spreadscan.sources.archive import read_archive, write_archive

    spark = page_requests.sparkSession
    try:
        held = _pages_held(read_archive(spark, archive_path))
        todo = incomplete_requests(page_requests, read_archive(spark, archive_path))
    except AnalysisException:  # nothing archived yet
        held, todo = 0, page_requests
    while not todo.isEmpty():
        write_archive(fetcher(todo), archive_path)
        got = read_archive(spark, archive_path)
        before, held = held, _pages_held(got)
        if held == before:
            break
        todo = incomplete_requests(page_requests, got)
    return read_archive(spark, archive_path)


def _pages_held(archived: DataFrame) -> int:
    return archived.where(F.col("http_status") == 200).select(*PAGE_KEY).distinct().count()

"""Jobs over stored API pages: flattening, rejects, page plans and request coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscan.operators import pages as P
from spreadscan.operators import requests as R
from spreadscan.schemas import EOD_FIELDS, EOD_REQUIRED, INDEX_FIELDS, INTRADAY_FIELDS
from spreadscan.sources.inputs import read_table


def _responses(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def flatten_eod(responses: DataFrame):
    rows, rejects = P.flatten(responses, "eod", EOD_REQUIRED)
    out = rows.select(*[F.col(f"rec.{f}").alias(f) for f in EOD_FIELDS], "ts", "response_id", "position",
                      "fetched_at", "request_id", "count_mismatch")
    return out, rejects


def flatten_intraday(responses: DataFrame):
    rows, rejects = P.flatten(responses, "intraday", ["date", "symbol", "exchange"])
    out = rows.select(*[F.col(f"rec.{f}").alias(f) for f in INTRADAY_FIELDS], "ts", "response_id", "position",
                      "fetched_at", "interval", "count_mismatch")
    return out, rejects


def flatten_index(responses: DataFrame):
    rows, rejects = P.flatten(responses, "index", INDEX_FIELDS)
    out = rows.select(*[F.col(f"rec.{f}").alias(f) for f in INDEX_FIELDS], "ts", "response_id", "position",
                      "fetched_at", "count_mismatch")
    return out, rejects


def flatten_exchanges(responses: DataFrame):
    rows, rejects = P.flatten(responses, "exchanges", [], time_field=None)
    out = rows.select(
        *[F.col(f"rec.{f}").alias(f) for f in ("name", "acronym", "mic", "country", "country_code", "city", "website")],
        F.col("rec.timezone.timezone").alias("tz_name"),
        F.col("rec.timezone.abbr").alias("tz_abbr"),
        F.col("rec.timezone.abbr_dst").alias("tz_abbr_dst"),
        F.col("rec.currency.code").alias("currency_code"),
        F.col("rec.currency.symbol").alias("currency_symbol"),
        F.col("rec.currency.name").alias("currency_name"),
        "response_id", "count_mismatch", "position", "fetched_at",
    )
    return out, rejects


def flatten_tickers(responses: DataFrame):
    rows, rejects = P.flatten(responses, "tickers", [], time_field=None)
    out = rows.select(
        *[F.col(f"rec.{f}").alias(f) for f in ("name", "symbol", "has_intraday", "has_eod", "country")],
        F.col("rec.stock_exchange.mic").alias("mic"),
        F.col("rec.stock_exchange.name").alias("exchange_name"),
        F.col("rec.stock_exchange.country_code").alias("country_code"),
        "response_id", "position", "fetched_at",
    )
    return out, rejects


def eod_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = flatten_eod(_responses(spark, data_dir))
    return rows.select(*EOD_FIELDS, "ts", "response_id", "position")


def eod_flatten_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_eod(_responses(spark, data_dir))[1]


def intraday_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = flatten_intraday(_responses(spark, data_dir))
    return rows.select(*INTRADAY_FIELDS, "ts", "response_id", "position")


def index_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = flatten_index(_responses(spark, data_dir))
    return rows.select(*INDEX_FIELDS, "ts", "response_id", "position")


def exchange_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_exchanges(_responses(spark, data_dir))[0].drop("position", "fetched_at")


def ticker_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = flatten_tickers(_responses(spark, data_dir))
    return rows.drop("fetched_at")


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.response_rejects(_responses(spark, data_dir))


def page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.page_plan(_responses(spark, data_dir))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_pages(_responses(spark, data_dir))


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested (request, exchange, symbol): pages returned, usable pages, rows delivered."""
    pairs = R.grid(read_table(spark, data_dir, "load_requests")).select("request_id", "exchange", "symbol")
    checked = P.page_checks(_responses(spark, data_dir).where(F.col("request_id").isNotNull()))
    ok = F.col("reason").isNull()
    got = checked.groupBy("request_id", "exchange", "symbol").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(ok, F.lit(1))).alias("n_ok"),
        F.sum(F.when(ok, F.col("n_data"))).cast("long").alias("n_rows"),
    )
    return pairs.join(got, ["request_id", "exchange", "symbol"], "left").select(
        "request_id", "exchange", "symbol",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_pages", "n_ok", "n_rows")],
    )


def lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.lookback(read_table(spark, data_dir, "load_requests")).select(
        "request_id", "date_from", "date_to", "valid"
    )


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.grid(read_table(spark, data_dir, "load_requests")).select(
        "request_id", "dataset", "exchange", "symbol", "interval", "date_from", "date_to"
    )


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next end-of-day fetches: what the load requests want and the bar table lacks."""
    wanted = R.grid(read_table(spark, data_dir, "load_requests").where(F.col("dataset") == "eod")).where("valid")
    return R.fetch_plan(wanted, read_table(spark, data_dir, "eod_bars"))


def trade_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored EOD bars that some valid 'eod' load request asks for."""
    wanted = R.grid(read_table(spark, data_dir, "load_requests").where(F.col("dataset") == "eod")).where("valid")
    return R.select_bars(read_table(spark, data_dir, "eod_bars"), wanted)

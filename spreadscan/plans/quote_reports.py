"""Jobs over the quote topics: cleaning, conversion, cross-exchange comparison and reports.

Defaults: exchanges A = XKRN and B = XHLD, 15-minute windows, 30 minutes of lateness.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscan.functions.columns import utc_day
from spreadscan.operators import align, enrich, feed, spreads
from spreadscan.operators.quotes import all_quotes_from_feed, quotes_from_feed
from spreadscan.session import work_dir
from spreadscan.sources import tables
from spreadscan.sources.inputs import read_table

EXCHANGE_A = "XKRN"
EXCHANGE_B = "XHLD"
WINDOW_MINUTES = 15
SNAPSHOT_AS_OF = "2024-03-20T00:00:00+0000"
TARGET_CURRENCY = "USD"


def _lookups(spark, data_dir):
    cur = enrich.currency_lookup(read_table(spark, data_dir, "exchange_currencies"))
    rates = enrich.rate_lookup(read_table(spark, data_dir, "fx_rates"))
    return cur, rates


def load_quotes(spark: SparkSession, data_dir: str, few_exchanges: bool = False) -> DataFrame:
    """Usable quotes of all quote topics, each message once. With ``few_exchanges`` they are read in the order that
    suits reports which go on to filter them by exchange; the rows are the same."""
    read = quotes_from_feed if few_exchanges else all_quotes_from_feed
    return read(read_table(spark, data_dir, "feed_messages"))


def load_converted(spark: SparkSession, data_dir: str, few_exchanges: bool = False) -> tuple[DataFrame, DataFrame]:
    """(converted quotes with price_base, rejected quotes with reason)."""
    cur, rates = _lookups(spark, data_dir)
    return enrich.convert(load_quotes(spark, data_dir, few_exchanges), cur, rates)


def pair_spreads(spark: SparkSession, data_dir: str, exchange_a: str = EXCHANGE_A,
                 exchange_b: str = EXCHANGE_B, minutes: int = WINDOW_MINUTES) -> DataFrame:
    converted, _ = load_converted(spark, data_dir, few_exchanges=True)
    matched = align.match_pair(converted, exchange_a, exchange_b, minutes)
    return spreads.spreads(matched, exchange_a, exchange_b)


# --- cleaning -------------------------------------------------------------

def feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic dump without dump copies and at-least-once re-sends."""
    return feed.dedupe_feed(read_table(spark, data_dir, "feed_messages"))


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote topic and reason, the messages the comparison cannot use."""
    cur, rates = _lookups(spark, data_dir)
    return feed.reject_counts(feed.quote_rejects(read_table(spark, data_dir, "feed_messages"), cur, rates))


# --- enrichment -----------------------------------------------------------

def currency_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    cur, _ = _lookups(spark, data_dir)
    q = enrich.with_currency(load_quotes(spark, data_dir), cur)
    return q.select("topic", "slot", "msg_offset", "symbol", "exchange", "ts", "price", "currency")


def fx_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    cur, rates = _lookups(spark, data_dir)
    q = enrich.with_conversion(load_quotes(spark, data_dir), cur, rates)
    return q.select("topic", "slot", "msg_offset", "symbol", "exchange", "ts", "price", "currency", "rate")


def price_normalize(spark: SparkSession, data_dir: str, target: str = TARGET_CURRENCY) -> DataFrame:
    """Accepted quotes in base units and in ``target``; see :func:`price_normalize_rejects`."""
    converted, _ = load_converted(spark, data_dir)
    _, rates = _lookups(spark, data_dir)
    # One value for the whole job: a scalar subquery, evaluated once.
    target_rate = rates.where(F.col("currency") == target).select("rate").scalar()
    return converted.select(
        "topic", "slot", "msg_offset", "symbol", "exchange", "ts", "price", "price_base",
        F.when(target_rate > 0, enrich.in_currency("price_base", target_rate))
        .cast("double").alias("price_usd"),
    )


def price_normalize_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes that cannot be converted, with the reason."""
    _, rejected = load_converted(spark, data_dir)
    return rejected.select("topic", "slot", "msg_offset", "symbol", "exchange", "ts", "price", "reason")


# --- comparison -----------------------------------------------------------

def cross_exchange_match(spark: SparkSession, data_dir: str, exchange_a: str = EXCHANGE_A,
                         exchange_b: str = EXCHANGE_B, minutes: int = WINDOW_MINUTES) -> DataFrame:
    m = align.match_pair(load_quotes(spark, data_dir, few_exchanges=True), exchange_a, exchange_b, minutes, carry=())
    return m.select(
        "symbol", "window_start",
        F.col("a.price").alias("price_a_local"), F.col("b.price").alias("price_b_local"),
        F.col("a.ts").alias("ts_a"), F.col("b.ts").alias("ts_b"),
    )


def price_spread(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return spreads.spread_report(pair_spreads(spark, data_dir, **kw))


def spread_filter(spark: SparkSession, data_dir: str, min_abs: float = 0.0, **kw) -> DataFrame:
    return spreads.spread_report(spreads.opportunities(pair_spreads(spark, data_dir, **kw), min_abs))


def multi_pair_match(spark: SparkSession, data_dir: str, minutes: int = WINDOW_MINUTES) -> DataFrame:
    converted, _ = load_converted(spark, data_dir)
    per_window = align.latest_per_window(converted, minutes)
    return spreads.multi_pair_report(spreads.multi_pair_spreads(align.exchange_pairs(per_window)))


def _converted_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with ``price_base`` at the rate of their own UTC day; quotes without one are left out."""
    rates = enrich.daily_conversion(read_table(spark, data_dir, "exchange_currencies"),
                                    read_table(spark, data_dir, "fx_rate_history"))
    quotes = enrich.with_daily_rate(load_quotes(spark, data_dir, few_exchanges=True), rates, utc_day("ts"))
    return quotes.withColumn("price_base", enrich.base_price())


def arbitrage_potential(spark: SparkSession, data_dir: str, minutes: int = WINDOW_MINUTES,
                        target: tables.TableTarget | None = None) -> DataFrame:
    """What price differences between exchanges could have earned per day, given the traded volume."""
    windows = align.latest_per_window(_converted_by_day(spark, data_dir), minutes, with_volume=True)
    res = spreads.potential(align.match_all_pairs(windows))
    target = target or tables.TableTarget(path=work_dir(spark, "arbitrage-potential"))
    return tables.merge(res, target, key=["symbol", "trade_date", "exchange_a", "exchange_b"], order=[])


def arbitrage_review(spark: SparkSession, data_dir: str, live: DataFrame, exchange_a: str = EXCHANGE_A,
                     exchange_b: str = EXCHANGE_B, minutes: int = WINDOW_MINUTES,
                     target: tables.TableTarget | None = None) -> DataFrame:
    """Live results (symbol, window_start, spread_pct) judged again with late quotes and each day's own rates."""
    matched = align.match_pair(_converted_by_day(spark, data_dir), exchange_a, exchange_b, minutes)
    later = spreads.opportunities(spreads.spreads(matched, exchange_a, exchange_b))
    res = spreads.review(live.select("symbol", "window_start", F.col("spread_pct").alias("pct")),
                         later.select("symbol", "window_start", F.col("pct_dec").alias("pct")))
    target = target or tables.TableTarget(path=work_dir(spark, "arbitrage-review"))
    return tables.merge(res, target, key=["symbol", "window_start"], order=[])


def daily_spread_summary(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return spreads.daily_summary(pair_spreads(spark, data_dir, **kw))


def top_spreads(spark: SparkSession, data_dir: str, n: int = 10, **kw) -> DataFrame:
    return spreads.top_spreads(pair_spreads(spark, data_dir, **kw), n)


def arbitrage_episodes(spark: SparkSession, data_dir: str, minutes: int = WINDOW_MINUTES, **kw) -> DataFrame:
    return spreads.episodes(pair_spreads(spark, data_dir, minutes=minutes, **kw), minutes)


def approx_spread_quantiles(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return spreads.gap_quantiles(pair_spreads(spark, data_dir, **kw))


# --- activity -------------------------------------------------------------

def interval_bars(spark: SparkSession, data_dir: str, minutes: int = WINDOW_MINUTES) -> DataFrame:
    return feed.interval_bars(load_quotes(spark, data_dir), minutes)


def exchange_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.exchange_activity(load_quotes(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.active_symbols_estimate(load_quotes(spark, data_dir))


def quote_snapshot(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    converted, _ = load_converted(spark, data_dir)
    return feed.snapshot(converted, as_of)


def spread_alerts(spark: SparkSession, data_dir: str, min_windows: int = 2, min_abs_pct: float = 0.1,
                  **kw) -> DataFrame:
    """Arbitrage episodes worth acting on: at least ``min_windows`` consecutive windows with a
    same-sign spread whose largest |spread_pct| reaches ``min_abs_pct``, and where to buy."""
    a = kw.get("exchange_a", EXCHANGE_A)
    b = kw.get("exchange_b", EXCHANGE_B)
    ep = arbitrage_episodes(spark, data_dir, **kw)
    return ep.where((F.col("n_windows") >= min_windows) & (F.col("max_abs_pct") >= min_abs_pct)).withColumn(
        "buy_exchange", F.when(F.col("sign") > 0, F.lit(b)).otherwise(F.lit(a)))

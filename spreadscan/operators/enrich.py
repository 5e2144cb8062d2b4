"""Currency lookups and price conversion.

``exchange_currencies`` maps a MIC to its country and trading currency; MICs may be
padded with spaces. ``fx_rates`` gives base-currency units per unit of a currency
(one snapshot, base unnamed). Both are dictionaries bounded by the number of
exchanges and currencies in the world, so the joins ask Spark to broadcast them.
Left to its estimates, Spark may broadcast the quotes instead: a stream's last
batches read no new files and look empty, yet release every quote still held as state.

Prices are converted in exact decimals: ``price_base = decimal(18,6) price *
decimal(18,6) rate`` is exact in ``decimal(38,12)``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadscan.functions.columns import blank_to_null
from spreadscan.schemas import BASE_TYPE, PRICE_TYPE, RATE_TYPE


def _unambiguous(lookup: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per key. Nulls don't matter. A value that differs between the key's other rows becomes null,
    so nothing is converted with a guessed currency or rate; the other values stay."""
    same = [F.when(F.min(v) == F.max(v), F.max(v)).alias(v) for v in values]
    return lookup.groupBy(key).agg(*same)


def currency_lookup(exchange_currencies: DataFrame) -> DataFrame:
    """Trimmed MIC -> (country, currency); identical rows count once, conflicting MICs get
    no currency."""
    rows = exchange_currencies.select(
        blank_to_null("mic").alias("mic"),
        blank_to_null("country").alias("country"),
        blank_to_null("currency").alias("currency"),
    ).distinct()
    return _unambiguous(rows, "mic", ["country", "currency"])


def rate_lookup(fx_rates: DataFrame) -> DataFrame:
    """Trimmed currency -> exact rate; identical rows count once, conflicting rates none."""
    rows = fx_rates.select(
        blank_to_null("currency").alias("currency"),
        F.col("rate").cast(RATE_TYPE).alias("rate"),
    ).distinct()
    return _unambiguous(rows, "currency", ["rate"])


def daily_conversion(exchange_currencies: DataFrame, rate_history: DataFrame) -> DataFrame:
    """(mic, first_day, next_day, rate): the rate of each exchange's currency from ``first_day`` until
    before ``next_day`` (null for the latest one).

    Rates of 0 or less and missing days leave the previous rate in force. An exchange takes part if it
    has exactly one currency; its rows without a currency don't matter.
    """
    mics = exchange_currencies.select(blank_to_null("mic").alias("mic"), blank_to_null("currency").alias("currency"))
    mics = mics.groupBy("mic").agg(F.min("currency").alias("currency"), F.max("currency").alias("_other")).where(
        F.col("currency") == F.col("_other")).drop("_other")
    rates = rate_history.where((F.col("rate") > 0) & F.col("rate_date").isNotNull()).groupBy(
        blank_to_null("currency").alias("currency"), F.col("rate_date").alias("first_day")
    ).agg(F.max(F.col("rate").cast(RATE_TYPE)).alias("rate"))
    following = F.lead("first_day").over(Window.partitionBy("currency").orderBy("first_day"))
    return rates.withColumn("next_day", following).join(mics, "currency").select("mic", "first_day", "next_day", "rate")


def with_daily_rate(rows: DataFrame, conversion: DataFrame, day: F.Column) -> DataFrame:
    """Rows with the ``rate`` of their exchange's currency on ``day``; rows without one are left out.

    At most one period matches a row. The lookup grows with days and exchanges, not with rows.
    """
    lk = conversion.withColumnRenamed("mic", "_mic")
    until = F.col("next_day").isNull() | (F.col("_day") < F.col("next_day"))
    joined = rows.withColumn("_day", day).join(
        lk, (F.col("exchange") == F.col("_mic")) & (F.col("_day") >= F.col("first_day")) & until)
    return joined.drop("_day", "_mic", "first_day", "next_day")


def with_currency(quotes: DataFrame, currencies: DataFrame, exchange_col: str = "exchange") -> DataFrame:
    """Add ``currency`` of the quote's exchange (null when the MIC is unknown)."""
    lk = currencies.select(F.col("mic").alias("_mic"), "currency")
    return quotes.join(lk, quotes[exchange_col] == lk["_mic"], "left").drop("_mic")


def with_rate(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate`` of the quote's currency (null when absent; 0 kept as 0)."""
    lk = rates.select(F.col("currency").alias("_cur"), "rate")
    return quotes.join(lk, quotes["currency"] == lk["_cur"], "left").drop("_cur")


def conversion_lookup(currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """MIC -> (currency, rate): the two small lookups joined once, before they meet the quotes."""
    return currencies.join(rates, "currency", "left").select("mic", "currency", "rate")


def with_conversion(quotes: DataFrame, currencies: DataFrame, rates: DataFrame,
                    exchange_col: str = "exchange") -> DataFrame:
    """Add currency and rate in one join of the quotes against the combined lookup."""
    lk = F.broadcast(conversion_lookup(currencies, rates).withColumnRenamed("mic", "_mic"))
    return quotes.join(lk, quotes[exchange_col] == lk["_mic"], "left").drop("_mic")


def reject_reason() -> F.Column:
    """Why a quote with currency and rate columns cannot be converted (null if it can)."""
    return (
        F.when(F.col("currency").isNull(), F.lit("no_currency"))
        .when(F.col("rate").isNull() | (F.col("rate") <= 0), F.lit("no_rate"))
    )


def base_price(price_col: str = "price") -> F.Column:
    """Exact price in base units: decimal(18,6) price times decimal(18,6) rate."""
    return (F.col(price_col).cast(PRICE_TYPE) * F.col("rate")).cast(BASE_TYPE)


def convert(quotes: DataFrame, currencies: DataFrame, rates: DataFrame,
            price_col: str = "price") -> tuple[DataFrame, DataFrame]:
    """Split quotes into (converted, rejected).

    Converted rows gain ``currency``, ``rate`` and ``price_base``; rejected rows gain
    ``currency``, ``rate`` and ``reason`` ('no_currency' or 'no_rate').
    """
    enriched = with_conversion(quotes, currencies, rates).withColumn("reason", reject_reason())
    ok = enriched.where(F.col("reason").isNull()).drop("reason").withColumn(
        "price_base", base_price(price_col)
    )
    bad = enriched.where(F.col("reason").isNotNull())
    return ok, bad


def in_currency(base_col: str, target_rate: F.Column) -> F.Column:
    """Convert a base-unit amount to a target currency, rounded to 6 decimals."""
    return F.round(F.col(base_col) / target_rate, 6)

"""Dictionaries and lookups: the exchange dictionary, currency lookups and ticker listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadscan.functions.columns import blank_to_null
from spreadscan.operators.eod import latest_version
from spreadscan.schemas import RATE_TYPE


def fail_on_conflicts(lookup: DataFrame, key: str, what: str) -> DataFrame:
    """Raise at run time if a key still has two different rows (identical rows removed first).

    The check is a filter, so column pruning cannot drop it.
    """
    counted = lookup.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    ok = F.when(F.col("_n") > 1,
                F.raise_error(F.concat(F.lit(f"conflicting {what} rows for "), F.col(key).cast("string")))) \
        .otherwise(F.lit(True))
    return counted.where(ok.cast("boolean")).drop("_n")


def clean_exchange_currencies(raw: DataFrame) -> DataFrame:
    """Trimmed MIC -> country, currency; empty text null; identical rows once; conflicts fail."""
    t = raw.select(*[blank_to_null(c).alias(c) for c in ("mic", "country", "currency")]).distinct()
    return fail_on_conflicts(t, "mic", "exchange currency")


def clean_rates(raw: DataFrame) -> DataFrame:
    """Trimmed currency -> exact decimal(18,6) rate; identical rows once; conflicts fail."""
    t = raw.select(blank_to_null("currency").alias("currency"), F.col("rate").cast(RATE_TYPE).alias("rate")).distinct()
    return fail_on_conflicts(t, "currency", "rate")


def dictionary_check(exchanges: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Per MIC in the dictionary or the lookup: both currencies, whether a rate exists, status."""
    d = exchanges.select(blank_to_null("mic").alias("mic"),
                         blank_to_null(F.col("currency.code")).alias("dict_currency")).distinct().where("mic is not null")
    lk = currencies.select(blank_to_null("mic").alias("mic"),
                           blank_to_null("currency").alias("lookup_currency")).distinct()
    r = rates.select(blank_to_null("currency").alias("_cur"), F.col("rate")).where(F.col("rate") > 0) \
        .select("_cur").distinct()
    both = d.withColumn("in_dict", F.lit(True)).join(lk.withColumn("in_lookup", F.lit(True)), "mic", "full")
    j = both.join(r, both["lookup_currency"] == r["_cur"], "left")
    has_rate = j["_cur"].isNotNull()
    status = (
        F.when(F.col("in_dict").isNull(), F.lit("missing_in_dictionary"))
        .when(F.col("in_lookup").isNull(), F.lit("missing_in_lookup"))
        .when(F.col("dict_currency").isNotNull() & F.col("lookup_currency").isNotNull()
              & (F.col("dict_currency") != F.col("lookup_currency")), F.lit("currency_differs"))
        .when(F.col("lookup_currency").isNull(), F.lit("no_currency"))
        .when(~has_rate, F.lit("no_rate"))
        .otherwise(F.lit("ok"))
    )
    return j.select("mic", "dict_currency", "lookup_currency", has_rate.alias("has_rate"), status.alias("status"))


def cross_listed(tickers: DataFrame, min_exchanges: int = 2) -> DataFrame:
    """Symbols listed on at least ``min_exchanges`` distinct MICs, with the sorted MIC list.

    The list per symbol is bounded by the number of exchanges in the world.
    """
    t = tickers.select("symbol", F.trim(F.col("stock_exchange.mic")).alias("mic")).where(
        F.col("symbol").isNotNull() & F.col("mic").isNotNull()
    )
    g = t.groupBy("symbol").agg(F.array_sort(F.collect_set("mic")).alias("mics"))
    return g.select("symbol", F.size("mics").cast("long").alias("n_exchanges"), "mics").where(
        F.col("n_exchanges") >= min_exchanges
    )


def refresh_exchanges(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored exchanges with every fetched one put in their place as a whole, by MIC.

    ``fetched`` holds flattened exchange rows; the latest fetch wins, ties to the higher
    response_id, then the lower position. ``source`` tells which side a row comes from.
    """
    parts = {"tz_name": "timezone.timezone", "tz_abbr": "timezone.abbr", "tz_abbr_dst": "timezone.abbr_dst",
             "currency_code": "currency.code", "currency_symbol": "currency.symbol", "currency_name": "currency.name"}
    columns = ["mic", "name", "acronym", "country", "country_code", "city", "website", *parts]
    new = latest_version(fetched.where("mic IS NOT NULL").select(*columns, "fetched_at", "response_id", "position"),
                         key=["mic"], order=["fetched_at", "response_id", "-position"])
    new = new.select(*columns, F.lit("fetched").alias("source"))
    old = stored.where("mic IS NOT NULL").select(*columns[:7], *(F.col(path).alias(c) for c, path in parts.items()))
    old = latest_version(old, key=["mic"], order=[]).join(new.select("mic"), "mic", "left_anti")
    return new.unionByName(old.withColumn("source", F.lit("stored")))


def refresh_tickers(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored listings refreshed by fetched ones on (symbol, mic).

    ``fetched`` holds flattened ticker rows with fetched_at and response_id; the
    latest fetch wins, ties to the higher response_id.
    """
    cols = ["name", "has_intraday", "has_eod", "country"]
    f = fetched.where(F.col("symbol").isNotNull() & F.col("mic").isNotNull()).groupBy("symbol", "mic").agg(
        F.max(F.struct("fetched_at", "response_id", *cols)).alias("v")
    ).select("symbol", "mic", *[F.col(f"v.{c}").alias(c) for c in cols], F.lit("fetched").alias("source"))
    s = stored.select("symbol", F.col("stock_exchange.mic").alias("mic"), *cols).where(
        F.col("symbol").isNotNull() & F.col("mic").isNotNull()
    ).groupBy("symbol", "mic").agg(F.max(F.struct(*cols)).alias("v")).select(
        "symbol", "mic", *[F.col(f"v.{c}").alias(c) for c in cols], F.lit("stored").alias("source")
    )
    kept = s.join(f.select("symbol", "mic"), ["symbol", "mic"], "left_anti")
    return f.unionByName(kept).select("symbol", "mic", *cols, "source")

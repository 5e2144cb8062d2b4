"""Operators over raw topic records (key, value, topic, slot, offset, broker time)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscan.functions.columns import bar_time, is_utf8, utf8, utc_day, whole_minutes, window_start
from spreadscan.operators.enrich import with_conversion
from spreadscan.operators.quotes import decode_quotes, quote_records


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per (topic, slot, msg_offset); equal coordinates mean dump copies."""
    return feed.dropDuplicates(["topic", "slot", "msg_offset"])


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per message: per (topic, msg_value) the earliest broker time wins, ties to
    the lower (slot, msg_offset). Dump copies collapse on the way, since they share the value."""
    first = F.min(F.struct("msg_ts", "slot", "msg_offset", "msg_key")).alias("k")
    return feed.groupBy("topic", "msg_value").agg(first).select(
        F.col("k.msg_key").alias("msg_key"), "msg_value", "topic",
        F.col("k.slot").alias("slot"), F.col("k.msg_offset").alias("msg_offset"),
        F.col("k.msg_ts").alias("msg_ts"),
    )


def topic_counts(feed: DataFrame) -> DataFrame:
    """Per topic, in one aggregate over one scan: rows, distinct records, distinct keys."""
    return feed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("slot", "msg_offset").alias("n_records"),
        F.count_distinct("msg_key").alias("n_keys"),
    )


def quote_rejects(feed: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Every distinct quote message with the first reason it cannot be compared (or null).

    Reasons in order: not_json, bad_time, no_price, no_currency, no_rate.
    """
    msgs = quote_records(feed).select("topic", "msg_value").distinct()
    d = decode_quotes(msgs).select(
        "topic", "is_object",
        bar_time(F.col("q.date")).alias("ts"),
        F.col("q.last").alias("last"),
        F.col("q.exchange").alias("exchange"),
    )
    e = with_conversion(d, currencies, rates)
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(F.col("last").isNull() | (F.col("last") <= 0), F.lit("no_price"))
        .when(F.col("currency").isNull(), F.lit("no_currency"))
        .when(F.col("rate").isNull() | (F.col("rate") <= 0), F.lit("no_rate"))
    )
    return e.select("topic", reason.alias("reason"))


def reject_counts(rejects: DataFrame) -> DataFrame:
    return rejects.where(F.col("reason").isNotNull()).groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("n")
    )


def interval_bars(quotes: DataFrame, minutes: int = 15) -> DataFrame:
    """One OHLC bar per (symbol, exchange, window) in local currency.

    open is the earliest quote and close the latest; ties on ts go to the higher
    msg_offset, then the higher price. volume sums with nulls as 0.
    """
    first = F.min(F.struct(F.col("ts"), -F.col("msg_offset"), -F.col("price"), F.col("price").alias("p")))
    last = F.max(F.struct("ts", "msg_offset", "price"))
    return (
        quotes.withColumn("window_start", window_start("ts", minutes))
        .groupBy("symbol", "exchange", "window_start")
        .agg(
            first.alias("o"), last.alias("c"),
            F.max("price").alias("high"), F.min("price").alias("low"),
            F.sum(F.coalesce(F.col("volume"), F.lit(0.0))).alias("volume"),
            F.count(F.lit(1)).alias("n_quotes"),
        )
        .select(
            "symbol", "exchange", "window_start",
            F.col("o.p").alias("open"), "high", "low", F.col("c.price").alias("close"),
            "volume", "n_quotes",
        )
    )


def exchange_activity(quotes: DataFrame, late_minutes: int = 30) -> DataFrame:
    """Per exchange and UTC day: quotes, distinct symbols, first and last time, and quotes
    that reached the broker more than ``late_minutes`` after their time.

    Two aggregates: per (exchange, day, symbol) first, which collapses map-side to one row
    per symbol, then per (exchange, day), where counting rows counts symbols exactly.
    """
    late = F.col("msg_ts") > F.col("ts") + F.expr(f"INTERVAL {late_minutes} MINUTES")
    per_symbol = quotes.withColumn("trade_date", utc_day("ts")).groupBy("exchange", "trade_date", "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.when(late, F.lit(1))).alias("late"),
    )
    return per_symbol.groupBy("exchange", "trade_date").agg(
        F.sum("n").alias("n_quotes"),
        F.count(F.lit(1)).alias("n_symbols"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("late").alias("late_quotes"),
    )


def active_symbols_estimate(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per exchange and UTC day: exact quote count and a HyperLogLog++ symbol estimate."""
    return (
        quotes.withColumn("trade_date", utc_day("ts"))
        .groupBy("exchange", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("n_quotes"),
            F.approx_count_distinct("symbol", rsd).cast("double").alias("n_symbols_est"),
        )
    )


def snapshot(converted: DataFrame, as_of) -> DataFrame:
    """Latest converted quote per (symbol, exchange) strictly before ``as_of`` (text with an
    offset, such as ``2024-03-20T00:00:00+0000``, or a datetime)."""
    as_of_col = bar_time(F.lit(as_of)) if isinstance(as_of, str) else F.lit(as_of)
    pick = F.max(F.struct("ts", "msg_offset", "price", "price_base")).alias("p")
    return (
        converted.where(F.col("ts") < as_of_col)
        .groupBy("symbol", "exchange")
        .agg(pick)
        .select(
            "symbol", "exchange", F.col("p.ts").alias("ts"),
            F.col("p.price").alias("price"),
            F.col("p.price_base").cast("double").alias("price_base"),
            whole_minutes(as_of_col, F.col("p.ts")).alias("age_min"),
        )
    )


def decode_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode quote-topic JSON into the nine intraday fields; (rows, rejects with raw value)."""
    d = decode_quotes(records)
    ok = d.where(F.col("is_object")).select(
        "topic", "slot", "msg_offset", "msg_ts",
        *[F.col(f"q.{f}").alias(f) for f in
          ("date", "symbol", "exchange", "open", "high", "low", "close", "last", "volume")],
    )
    bad = d.where(~F.col("is_object")).select(
        "topic", "slot", "msg_offset", "msg_ts", utf8("msg_value").alias("value"),
        F.when(~is_utf8("msg_value"), F.lit("not_utf8")).otherwise(F.lit("not_json_object")).alias("reason"),
    )
    return ok, bad


__all__ = [
    "distinct_records", "dedupe_feed", "topic_counts", "quote_rejects", "reject_counts",
    "interval_bars", "exchange_activity", "active_symbols_estimate", "snapshot", "decode_records",
]

"""Intraday bars: session-to-date values per day.

Within a session day ``open`` is constant, ``high``/``low`` are running extremes and
``volume`` is cumulative; ``close`` is the previous session's close and ``last``
the current price. Day partitions bound every window below to one instrument-day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadscan.functions.columns import bar_time, utc_day
from spreadscan.operators.eod import latest_version

DAY_KEY = ["symbol", "exchange", "trade_date"]


def with_time(bars: DataFrame) -> DataFrame:
    ts = bar_time("date")
    return bars.withColumn("ts", ts).withColumn("trade_date", utc_day(F.col("ts")))


def volume_increments(bars: DataFrame) -> DataFrame:
    """Per-bar volume from cumulative session volume; a day's increments sum to its last volume."""
    latest = latest_version(bars, order=["loaded_at", "volume"])
    rows = with_time(latest).where(F.col("volume").isNotNull() & F.col("ts").isNotNull())
    w = Window.partitionBy(*DAY_KEY).orderBy("ts")
    prev = F.lag("volume").over(w)
    return rows.select(
        "symbol", "exchange", "ts", "volume",
        F.when(prev.isNull(), F.col("volume")).otherwise(F.col("volume") - prev).alias("increment"),
    )


def session_violations(bars: DataFrame) -> DataFrame:
    """Session rows breaking: constant open, running high/low, non-decreasing volume."""
    latest = latest_version(bars.where(F.col("last").isNotNull()), order=["loaded_at"])
    rows = with_time(latest).where(F.col("ts").isNotNull())
    w = Window.partitionBy(*DAY_KEY).orderBy("ts")
    first_open = F.first("open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ph, pl, pv = F.lag("high").over(w), F.lag("low").over(w), F.lag("volume").over(w)
    rule = (
        F.when(F.col("open") != first_open, F.lit("open"))
        .when(F.col("high") < ph, F.lit("high"))
        .when(F.col("low") > pl, F.lit("low"))
        .when(F.col("volume") < pv, F.lit("volume"))
    )
    return rows.select("symbol", "exchange", "ts", rule.alias("rule")).where(F.col("rule").isNotNull())


def close_reconciliation(intraday: DataFrame, eod: DataFrame) -> DataFrame:
    """Per (symbol, exchange, day) of intraday rows: the day's max close against the close
    of the latest EOD bar dated before that day.

    An as-of lookup written as a union of both daily series and a running
    ``last(ignorenulls)`` per (symbol, exchange); the partition holds one row per day
    and source, so its size follows the calendar, not the trade volume.
    """
    intra = latest_version(intraday.where(F.col("close").isNotNull()), order=["loaded_at"])
    days = with_time(intra).where(F.col("ts").isNotNull()).groupBy("symbol", "exchange", "trade_date").agg(
        F.max("close").alias("intraday_close")
    )
    e = with_time(latest_version(eod)).where(F.col("ts").isNotNull())
    eod_days = e.groupBy("symbol", "exchange", "trade_date").agg(
        F.struct(F.max_by("close", "ts").alias("close")).alias("eod_bar")
    )
    both = days.select("symbol", "exchange", "trade_date", "intraday_close",
                       F.lit(None).cast("struct<close: double>").alias("eod_bar"), F.lit(0).alias("kind")).unionByName(
        eod_days.select("symbol", "exchange", "trade_date", F.lit(None).cast("double").alias("intraday_close"),
                        "eod_bar", F.lit(1).alias("kind"))
    )
    w = Window.partitionBy("symbol", "exchange").orderBy("trade_date", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # EOD rows of the same day sort after the intraday row, so only earlier days count.
    # A bar counts even if its close is null.
    prior = F.last("eod_bar", ignorenulls=True).over(w)["close"]
    return (
        both.withColumn("prior_close", prior)
        .where(F.col("kind") == 0)
        .select(
            "symbol", "exchange", "trade_date", "intraday_close",
            F.col("prior_close").alias("eod_close"),
            F.coalesce(F.col("intraday_close") == F.col("prior_close"), F.lit(False)).alias("match"),
        )
    )

"""What price differences between exchanges tell afterwards: whether they close, and whether a rate is wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadscan.functions.columns import blank_to_null, utc_day
from spreadscan.operators import align, enrich
from spreadscan.operators.spreads import difference
from spreadscan.plans.quote_reports import WINDOW_MINUTES, load_converted, load_quotes
from spreadscan.session import work_dir
from spreadscan.sources import tables
from spreadscan.sources.inputs import read_table


def closing(pairs: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per symbol and exchange pair: gaps that have a following window, what became of them, and which side moved.

    ``pairs`` is :func:`spreadscan.operators.align.exchange_pairs` output. ``move_a`` and ``move_b`` add up how far each
    exchange's price came towards the other's.
    """
    series = Window.partitionBy("symbol", "exchange_a", "exchange_b").orderBy("window_start")
    after = F.lead(F.struct("window_start", "pa", "pb")).over(series)
    follows = F.col("after.window_start") == F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")
    gap, left = difference(F.col("pa"), F.col("pb")), difference(F.col("after.pa"), F.col("after.pb"))
    sign = F.signum("gap").cast("int")
    gaps = pairs.withColumn("after", after).where(follows & (gap != 0)).select(
        "*", gap.alias("gap"), left.alias("left")).select(
        "symbol", "exchange_a", "exchange_b", "gap", "left", sign.alias("sign"),
        difference(F.col("pa"), F.col("after.pa")).alias("a"), difference(F.col("after.pb"), F.col("pb")).alias("b"))
    same = F.signum("left") == F.col("sign")
    return gaps.groupBy("symbol", "exchange_a", "exchange_b").agg(
        F.count("*").alias("n_gaps"), F.count_if(~same).alias("n_closed"),
        F.count_if(same & (F.abs("left") < F.abs("gap"))).alias("n_narrowed"),
        F.sum(F.when(F.col("sign") > 0, F.col("a")).otherwise(-F.col("a"))).cast("double").alias("move_a"),
        F.sum(F.when(F.col("sign") > 0, F.col("b")).otherwise(-F.col("b"))).cast("double").alias("move_b"))


def gap_closing(spark: SparkSession, data_dir: str, minutes: int = WINDOW_MINUTES,
                target: tables.TableTarget | None = None) -> DataFrame:
    """Whether price differences close in the next window, and which exchange's price moves."""
    windows = align.latest_per_window(load_converted(spark, data_dir)[0], minutes)
    res = closing(align.exchange_pairs(windows), minutes)
    return tables.merge(res, target or tables.TableTarget(path=work_dir(spark, "gap-closing")),
                        key=["symbol", "exchange_a", "exchange_b"], order=[])


def implied_rates(quotes: DataFrame, exchange_currencies: DataFrame, rate_history: DataFrame,
                  minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per currency and UTC day: the median rate at which its quotes would equal those in other currencies, and the stored rate.

    A symbol's latest quotes of one window are compared, each with every one in another currency that has a rate that day.
    """
    currencies = enrich.currency_lookup(exchange_currencies).where("currency IS NOT NULL").select("mic", "currency")
    latest = align.with_window(quotes, minutes).groupBy("symbol", "exchange", "window_start").agg(
        F.max(F.struct("ts", "price")).alias("p")).select("symbol", "exchange", "window_start", F.col("p.price").alias("price"))
    # The history of a currency, so that each day finds its latest rate: one row for each currency.
    known = rate_history.where("rate > 0").groupBy(blank_to_null("currency").alias("currency")).agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("rate_date", F.col("rate").cast("double").alias("rate"))))).alias("history"))
    lookup = currencies.join(known, "currency", "left")
    day = utc_day("window_start")
    rated = latest.join(lookup, latest["exchange"] == lookup["mic"]).withColumn("trade_date", day).withColumn(
        "rate", F.get(F.filter("history", lambda h: h["rate_date"] <= F.col("trade_date")), F.lit(0))["rate"])
    listed = rated.groupBy("symbol", "window_start", "trade_date").agg(F.collect_list(F.struct("currency", "price", "rate")).alias("xs"))
    compared = F.flatten(F.transform("xs", lambda x: F.transform(
        F.filter("xs", lambda y: (y["currency"] != x["currency"]) & y["rate"].isNotNull()),
        lambda y: F.struct(x["currency"].alias("currency"), x["rate"].alias("stored_rate"),
                           (y["price"] * y["rate"] / x["price"]).alias("implied")))))
    figures = listed.select("trade_date", F.inline(compared)).groupBy("currency", "trade_date").agg(
        F.count("*").alias("n_comparisons"), F.median("implied").alias("implied_rate"), F.max("stored_rate").alias("stored_rate"))
    return figures.withColumn("deviation_pct", 100 * (F.col("implied_rate") - F.col("stored_rate")) / F.col("stored_rate"))


def implied_fx_rates(spark: SparkSession, data_dir: str, target: tables.TableTarget | None = None) -> DataFrame:
    """Daily rates as instruments quoted in several currencies imply them; a large deviation points at a wrong stored rate."""
    res = implied_rates(load_quotes(spark, data_dir), read_table(spark, data_dir, "exchange_currencies"),
                        read_table(spark, data_dir, "fx_rate_history"))
    return tables.merge(res, target or tables.TableTarget(path=work_dir(spark, "implied-rates")), key=["currency", "trade_date"], order=[])

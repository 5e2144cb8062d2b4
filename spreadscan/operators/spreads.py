"""Price differences between exchanges and reports built on them.

``spread = price_a - price_b`` in exact base-unit decimals; ``spread_pct =
100 * spread / price_b`` as a double (null when ``price_b`` is 0);
``buy_exchange`` is the cheaper side, null when the prices are equal.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadscan.functions.columns import utc_day
from spreadscan.schemas import TERM_TYPE


def difference(price_a: F.Column, price_b: F.Column) -> F.Column:
    """price_a - price_b with all twelve decimals; a wider type would cost the last one."""
    return price_a.cast(TERM_TYPE) - price_b.cast(TERM_TYPE)


def pct(spread: F.Column, price_b: F.Column) -> F.Column:
    """100 * spread / price_b; null when price_b is 0."""
    return F.try_divide(F.lit(100.0) * spread.cast("double"), price_b.cast("double"))


def spreads(matched: DataFrame, exchange_a: str, exchange_b: str, value: str = "price_base") -> DataFrame:
    """Spread columns for :func:`spreadscan.operators.align.match_pair` output.

    Keeps exact decimals in ``spread_dec`` and ``pct_dec`` for filters and ordering.
    """
    pa, pb = F.col(f"a.{value}"), F.col(f"b.{value}")
    return matched.select(
        "window_start", "symbol",
        pa.alias("pa_dec"), pb.alias("pb_dec"),
        difference(pa, pb).alias("spread_dec"),
    ).select(
        "*",
        pct(F.col("spread_dec"), F.col("pb_dec")).alias("pct_dec"),
        F.when(F.col("spread_dec") > 0, F.lit(exchange_b))
        .when(F.col("spread_dec") < 0, F.lit(exchange_a))
        .alias("buy_exchange"),
    )


def spread_report(spr: DataFrame) -> DataFrame:
    """The public spread columns, prices as doubles and the percentage to six decimals."""
    return spr.select(
        "window_start", "symbol",
        F.col("pa_dec").cast("double").alias("price_a"),
        F.col("pb_dec").cast("double").alias("price_b"),
        F.col("spread_dec").cast("double").alias("spread"),
        F.round("pct_dec", 6).alias("spread_pct"),
        "buy_exchange",
    )


def opportunities(spr: DataFrame, min_abs: float = 0.0, min_pct: float = 0.0) -> DataFrame:
    """Windows whose exact spread exceeds ``min_abs`` (and |pct| exceeds ``min_pct`` if set)."""
    cond = F.abs(F.col("spread_dec")) > F.lit(min_abs)
    if min_pct:
        cond = cond & (F.abs(F.col("pct_dec")) > F.lit(min_pct))
    return spr.where(cond)


def daily_summary(spr: DataFrame) -> DataFrame:
    """Per symbol and UTC day: windows compared, non-zero windows, max |pct| and mean pct."""
    return (
        spr.withColumn("trade_date", utc_day("window_start"))
        .groupBy("symbol", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("n_windows"),
            F.count(F.when(F.col("spread_dec") != 0, F.lit(1))).alias("n_nonzero"),
            F.max(F.abs(F.col("pct_dec"))).cast("double").alias("max_abs_pct"),
            F.avg(F.col("pct_dec")).cast("double").alias("mean_pct"),
        )
    )


def top_spreads(spr: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` windows with the largest |spread_pct|, ties by symbol then window_start.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge of
    ``n`` rows per partition; no full sort of the input.
    """
    # Order by the unrounded ratio so that values equal only after rounding are not tied.
    key = F.abs(F.col("spread_dec").cast("double") / F.col("pb_dec").cast("double"))
    top = spr.where(F.col("pct_dec").isNotNull()).withColumn("_k", key) \
        .orderBy(F.col("_k").desc(), "symbol", "window_start").limit(n)
    w = Window.orderBy(F.col("_k").desc(), F.col("symbol"), F.col("window_start"))
    return top.select(
        F.row_number().over(w).cast("int").alias("top_rank"),
        "symbol", "window_start",
        F.col("pa_dec").cast("double").alias("price_a"),
        F.col("pb_dec").cast("double").alias("price_b"),
        F.col("pct_dec").cast("double").alias("spread_pct"),
    )


def episodes(spr: DataFrame, minutes: int = 15) -> DataFrame:
    """Merge consecutive non-zero windows of the same sign into episodes.

    Window index ``idx`` counts grid steps since the epoch; within (symbol, sign),
    ``idx - row_number`` is constant along a run of consecutive windows. A
    (symbol, sign) partition holds at most one row per grid step of the period,
    whatever the quote volume.
    """
    step = minutes * 60
    nz = spr.where(F.col("spread_dec") != 0).select(
        "symbol", "window_start",
        F.signum(F.col("spread_dec")).cast("int").alias("sign"),
        F.abs(F.col("pct_dec")).alias("abs_pct"),
        (F.unix_seconds("window_start") / step).cast("long").alias("idx"),
    )
    w = Window.partitionBy("symbol", "sign").orderBy("idx")
    runs = nz.withColumn("run", F.col("idx") - F.row_number().over(w))
    return (
        runs.groupBy("symbol", "sign", "run")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_start").alias("last_start"),
            F.count(F.lit(1)).alias("n_windows"),
            F.max("abs_pct").cast("double").alias("max_abs_pct"),
        )
        .select(
            "symbol", "episode_start",
            (F.col("last_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("episode_end"),
            "n_windows", "sign", "max_abs_pct",
        )
    )


def multi_pair_spreads(pairs: DataFrame) -> DataFrame:
    """Spread columns for :func:`spreadscan.operators.align.exchange_pairs` output."""
    pa, pb = F.col("pa"), F.col("pb")
    return pairs.select(
        "symbol", "window_start", "exchange_a", "exchange_b",
        pa.alias("pa_dec"), pb.alias("pb_dec"), difference(pa, pb).alias("spread_dec"),
    ).withColumn("pct_dec", pct(F.col("spread_dec"), F.col("pb_dec")))


def potential(pairs: DataFrame) -> DataFrame:
    """What the price differences could have earned, per symbol, UTC day and exchange pair.

    ``pairs`` is :func:`spreadscan.operators.align.match_all_pairs` output with ``volume``; a window's
    smaller volume could have been bought on one exchange and sold on the other.
    """
    gap = F.abs(difference(F.col("a.price_base"), F.col("b.price_base")))
    volume = F.least("a.volume", "b.volume")
    return pairs.where(gap != 0).groupBy(
        "symbol", utc_day("window_start").alias("trade_date"), "exchange_a", "exchange_b"
    ).agg(F.count("*").alias("n_windows"), F.sum(volume).alias("tradable_volume"),
          F.sum(gap.cast("double") * volume).alias("potential"))


def review(live: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Compare two sets of non-zero spreads (symbol, window_start, pct): per window both percentages and an outcome.

    'confirmed' and 'reversed' tell whether the signs agree, 'vanished' has a live result only and
    'missed' a reviewed one only.
    """
    key = ["symbol", "window_start"]
    both = live.select(*key, F.col("pct").alias("live")).join(reviewed.select(*key, F.col("pct").alias("later")), key, "full")
    outcome = (F.when(F.col("later").isNull(), F.lit("vanished")).when(F.col("live").isNull(), F.lit("missed"))
               .when(F.signum("live") == F.signum("later"), F.lit("confirmed")).otherwise(F.lit("reversed")))
    return both.select(*key, F.round("live", 6).alias("live_pct"), F.round("later", 6).alias("review_pct"),
                       outcome.alias("outcome"))


def multi_pair_report(spr: DataFrame) -> DataFrame:
    return spr.select(
        "symbol", "window_start", "exchange_a", "exchange_b",
        F.col("pa_dec").cast("double").alias("price_a"),
        F.col("pb_dec").cast("double").alias("price_b"),
        F.col("spread_dec").cast("double").alias("spread"),
        F.round("pct_dec", 6).alias("spread_pct"),
    )


def gap_quantiles(spr: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol: windows compared and approximate median and 95th percentile of |pct|.

    ``percentile_approx`` keeps a bounded sketch per symbol and returns values that
    occur in the data; rank error is at most 1/accuracy of the count.
    """
    g = F.abs((F.col("pa_dec") - F.col("pb_dec")).cast("double") * 100 / F.col("pb_dec").cast("double"))
    q = F.percentile_approx(g, [0.5, 0.95], accuracy)
    return (
        spr.where(F.col("pb_dec") != 0)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_windows"), q.alias("q"))
        .select("symbol", "n_windows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )

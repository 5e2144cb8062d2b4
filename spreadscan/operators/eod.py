"""End-of-day bars: latest version per key, period figures and exchange comparisons.

Bars are keyed on (date, symbol, exchange). Repeated loads store a bar more than
once; the latest ``loaded_at`` wins, ties to the higher volume, then the higher close.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscan.functions.columns import bar_time, utc_day
from spreadscan.operators.enrich import conversion_lookup
from spreadscan.schemas import BASE_TYPE, EOD_FIELDS, EOD_REQUIRED, PRICE_TYPE

BAR_KEY = ["date", "symbol", "exchange"]
VERSION_ORDER = ["loaded_at", "volume", "close"]


def latest_version(bars: DataFrame, key=BAR_KEY, order=VERSION_ORDER) -> DataFrame:
    """One row per key: the greatest ``order`` tuple (nulls lowest). A column written
    ``-name`` counts ascending (the lowest wins; numeric columns). A null key value is
    a key of its own. Map-side partial aggregation collapses copies within a split."""
    rank = [(-F.col(o[1:])).alias(f"_o{i}") if o.startswith("-") else F.col(o).alias(f"_o{i}")
            for i, o in enumerate(order)]
    rest = [c for c in bars.columns if c not in key]
    pick = F.max(F.struct(*rank, *rest)).alias("_v")
    out = bars.groupBy(*key).agg(pick).select(*key, *[F.col(f"_v.{c}").alias(c) for c in rest])
    return out.select(*bars.columns)


def in_period(bars: DataFrame, start: str, end: str) -> DataFrame:
    """Bars with a symbol and a parsable date whose UTC day lies in [start, end]."""
    day = utc_day(bar_time("date"))
    first, last = (dt.date.fromisoformat(d) for d in (start, end))
    # Written dates lie within a day of the UTC day, whatever their offset; this plain range reaches the scan.
    near = F.col("date").between(str(first - dt.timedelta(1)), str(last + dt.timedelta(2)))
    return bars.where(near).where(
        F.col("symbol").isNotNull() & day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def extremes(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "exchange").agg(
        F.max("high").alias("max_high"), F.min("low").alias("min_low"),
        F.count(F.lit(1)).alias("n_days"),
    ).select("symbol", "exchange", "max_high", "min_low",
             (F.col("max_high") - F.col("min_low")).alias("price_range"), "n_days")


def averages(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "exchange").agg(
        F.avg("close").alias("avg_close"), F.avg("volume").alias("avg_volume"),
        F.sum("volume").alias("total_volume"), F.sum("dividend").alias("total_dividend"),
        F.count(F.lit(1)).alias("n_days"),
    )


def base_figures(bars: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Per (symbol, exchange), in exact base units: max high, min low, mean close.

    Bars of exchanges without a currency or a positive rate are skipped. The lookup
    joins first (two small tables) and then meets the bars once.
    """
    lk = conversion_lookup(currencies, rates).where(F.col("rate") > 0).select(
        F.col("mic").alias("_mic"), "rate"
    )
    conv = bars.join(lk, bars["exchange"] == lk["_mic"], "inner")

    def base(c):
        return (F.col(c).cast(PRICE_TYPE) * F.col("rate")).cast(BASE_TYPE)

    return conv.groupBy("symbol", "exchange").agg(
        F.max(base("high")).alias("max_p"), F.min(base("low")).alias("min_p"),
        F.avg(base("close")).alias("mean_p"),
    )


def symbol_figures(bars: DataFrame) -> DataFrame:
    """Per symbol, from bars with a ``rate``: counts, mean close, traded value, extremes and their exchanges.

    Each figure ignores nulls; exchanges that share an extreme are named by the first in text order.
    """
    def base(c):
        return (F.col(c).cast(PRICE_TYPE) * F.col("rate")).cast(BASE_TYPE)

    close = base("close").cast("double")
    per = bars.groupBy("symbol", "exchange").agg(
        F.count("*").alias("n"), F.sum(close).alias("closes"), F.count(close).alias("n_closes"),
        F.sum(close * F.col("volume")).alias("value"), F.max(base("high")).alias("high"), F.min(base("low")).alias("low"))
    top = F.min(F.when(F.col("high").isNotNull(), F.struct((-F.col("high")).alias("p"), "exchange")))
    bottom = F.min(F.when(F.col("low").isNotNull(), F.struct(F.col("low").alias("p"), "exchange")))
    return per.groupBy("symbol").agg(
        F.count("*").alias("n_exchanges"), F.sum("n").alias("n_bars"),
        F.try_divide(F.sum("closes"), F.sum("n_closes")).alias("avg_close"), F.sum("value").alias("total_value"),
        top.alias("top"), bottom.alias("bottom"),
    ).select("symbol", "n_exchanges", "n_bars", "avg_close", "total_value",
             (-F.col("top.p")).cast("double").alias("max_high"), F.col("top.exchange").alias("max_exchange"),
             F.col("bottom.p").cast("double").alias("min_low"), F.col("bottom.exchange").alias("min_exchange"),
             (-F.col("top.p") - F.col("bottom.p")).cast("double").alias("price_gap"))


def figure_diffs(a: str = "a", b: str = "b") -> list:
    ma, mb = F.col(f"{a}.max_p"), F.col(f"{b}.max_p")
    na, nb = F.col(f"{a}.min_p"), F.col(f"{b}.min_p")
    ea, eb = F.col(f"{a}.mean_p"), F.col(f"{b}.mean_p")
    return [
        (ma - mb).cast("double").alias("diff_max"),
        (na - nb).cast("double").alias("diff_min"),
        (ea - eb).cast("double").alias("diff_mean"),
        F.greatest(ma - nb, mb - na).cast("double").alias("widest_gap"),
    ]


def pair_figures(figs: DataFrame, exchange_a: str, exchange_b: str) -> DataFrame:
    """Differences of period figures between two exchanges, per symbol on both."""
    a = figs.where(F.col("exchange") == exchange_a).alias("a")
    b = figs.where(F.col("exchange") == exchange_b).alias("b")
    return a.join(b, F.col("a.symbol") == F.col("b.symbol")).select(F.col("a.symbol").alias("symbol"), *figure_diffs())


def all_pair_figures(figs: DataFrame) -> DataFrame:
    """The same differences for every unordered pair of exchanges holding a symbol.

    A symbol pairs at most the exchanges that list it, so the join on symbol emits
    pairs bounded by the number of exchanges per symbol.
    """
    a, b = figs.alias("a"), figs.alias("b")
    return a.join(b, (F.col("a.symbol") == F.col("b.symbol")) & (F.col("a.exchange") < F.col("b.exchange"))).select(
        F.col("a.symbol").alias("symbol"),
        F.col("a.exchange").alias("exchange_a"), F.col("b.exchange").alias("exchange_b"),
        *figure_diffs(),
    )


def conform(frame: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bind a frame by column name to the fifteen typed EOD fields.

    Returns (rows, rejects). Missing optional columns become null; a row missing a
    required value is rejected with the first missing field named.
    """
    cols = set(frame.columns)
    typed = [
        (F.col(f).try_cast("string" if f in ("symbol", "exchange", "date") else "double") if f in cols
         else F.lit(None).cast("string" if f in ("symbol", "exchange", "date") else "double")).alias(f)
        for f in EOD_FIELDS
    ]
    t = frame.select(*typed)
    missing = None
    for f in EOD_REQUIRED:
        cond = F.col(f).isNull()
        missing = F.when(cond, F.lit(f)) if missing is None else missing.when(cond, F.lit(f))
    r = t.withColumn("missing_field", missing)
    return r.where(F.col("missing_field").isNull()).drop("missing_field"), r.where(F.col("missing_field").isNotNull())


def sendable(bars: DataFrame) -> DataFrame:
    """Complete bars with a parsable date, plus ``ts``."""
    cond = F.lit(True)
    for f in EOD_REQUIRED:
        cond = cond & F.col(f).isNotNull()
    return bars.withColumn("ts", bar_time("date")).where(cond & F.col("ts").isNotNull())

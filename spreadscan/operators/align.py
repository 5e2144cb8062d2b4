"""Aligning quotes of different exchanges on a time grid.

Windows are half-open tumbling intervals on the UTC grid (15 minutes by default).
Within a window each exchange contributes its latest quote: greatest ``ts``, ties to
the higher ``msg_offset``, then the higher price. The pick is one ``max`` over a
struct whose leading fields are that ordering, so it aggregates map-side before
the shuffle on (symbol, window).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscan.functions.columns import window_start

PICK_ORDER = ["ts", "msg_offset", "price"]


def _pick(cols) -> F.Column:
    extra = [c for c in cols if c not in PICK_ORDER]
    return F.struct(*PICK_ORDER, *extra)


def with_window(quotes: DataFrame, minutes: int = 15) -> DataFrame:
    return quotes.withColumn("window_start", window_start("ts", minutes))


def latest_per_window(quotes: DataFrame, minutes: int = 15, carry=("price_base",), with_volume: bool = False) -> DataFrame:
    """One row per (symbol, exchange, window_start) with the window's latest quote.

    Output: symbol, exchange, window_start, ts, msg_offset, price and the ``carry`` columns;
    ``with_volume`` adds the ``volume`` of all the window's quotes.
    """
    carry = [c for c in carry if c in quotes.columns]
    total = [F.sum(F.coalesce("volume", F.lit(0.0))).alias("volume")] if with_volume else []
    picked = (
        with_window(quotes, minutes)
        .groupBy("symbol", "exchange", "window_start")
        .agg(F.max(_pick(carry)).alias("p"), *total)
    )
    return picked.select("symbol", "exchange", "window_start", "p.*", *(["volume"] if with_volume else []))


def match_pair(quotes: DataFrame, exchange_a: str, exchange_b: str, minutes: int = 15,
               carry=("price_base",)) -> DataFrame:
    """Pair an instrument's latest quotes on exchanges A and B in the same window.

    One shuffle on (symbol, window_start) with a conditional pick per side; windows
    missing either side give no row. Output: symbol, window_start, a, b (structs of
    ts, msg_offset, price and the ``carry`` columns).
    """
    carry = [c for c in carry if c in quotes.columns]
    pick = _pick(carry)
    both = with_window(quotes.where(F.col("exchange").isin(exchange_a, exchange_b)), minutes)
    return (
        both.groupBy("symbol", "window_start")
        .agg(
            F.max(F.when(F.col("exchange") == exchange_a, pick)).alias("a"),
            F.max(F.when(F.col("exchange") == exchange_b, pick)).alias("b"),
        )
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
    )


def match_all_pairs(per_window: DataFrame) -> DataFrame:
    """Every pair of exchanges quoting the same symbol in the same window, exchange_a < exchange_b.

    Input is :func:`latest_per_window` output, at most one row per exchange for a
    (symbol, window), so a group pairs at most as many rows as there are exchanges.
    """
    cols = [c for c in per_window.columns if c not in ("symbol", "window_start", "exchange")]
    a = per_window.select("symbol", "window_start", F.col("exchange").alias("exchange_a"),
                          F.struct(*cols).alias("a"))
    b = per_window.select("symbol", "window_start", F.col("exchange").alias("exchange_b"),
                          F.struct(*cols).alias("b"))
    return a.join(b, ["symbol", "window_start"]).where(F.col("exchange_a") < F.col("exchange_b"))


def exchange_pairs(per_window: DataFrame, value: str = "price_base") -> DataFrame:
    """(symbol, window_start, exchange_a, exchange_b, pa, pb) for every pair, exchange_a < exchange_b, from one shuffle.

    A (symbol, window) group holds at most one entry for each exchange, so its list stays small.
    """
    listed = per_window.groupBy("symbol", "window_start").agg(
        F.array_sort(F.collect_list(F.struct("exchange", F.col(value).alias("v")))).alias("xs"))
    pairs = F.flatten(F.transform("xs", lambda x, i: F.transform(
        F.slice("xs", i + 2, F.size("xs")), lambda y: F.struct(x.alias("a"), y.alias("b")))))
    return listed.select("symbol", "window_start", F.inline(pairs)).select(
        "symbol", "window_start", F.col("a.exchange").alias("exchange_a"), F.col("b.exchange").alias("exchange_b"),
        F.col("a.v").alias("pa"), F.col("b.v").alias("pb"))

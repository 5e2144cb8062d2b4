"""Load requests: date settings into ranges, and exchange x ticker expansion.

A request names a dataset, comma lists of exchanges and tickers, and either
``T-n`` (the ``n`` days up to the run date ``as_of``) or ``list`` (the span of the
listed trade dates).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadscan.functions.columns import bar_time, clean_list, utc_day


def lookback(requests: DataFrame) -> DataFrame:
    """Add ``date_from``, ``date_to`` and ``valid`` to each request."""
    mode = F.col("autodate")
    n_text = F.trim(F.col("autodate_n"))
    n = F.when(n_text.rlike(r"^[+-]?[0-9]{1,9}$"), n_text.cast("int"))
    listed = F.filter(
        F.transform(
            F.filter(F.transform(F.split(F.col("tradedate_list"), ","), lambda x: F.trim(x)),
                     lambda x: x != F.lit("")),
            lambda x: F.try_to_date(x, "yyyy-MM-dd"),
        ),
        lambda d: d.isNotNull(),
    )
    tn = mode == F.lit("T-n")
    lst = mode == F.lit("list")
    date_from = (
        F.when(tn & n.isNotNull(), F.date_sub(F.col("as_of"), n))
        .when(lst & (F.size(listed) > 0), F.array_min(listed))
    )
    date_to = (
        F.when(tn & n.isNotNull(), F.col("as_of"))
        .when(lst & (F.size(listed) > 0), F.array_max(listed))
    )
    return requests.select(
        "*", date_from.alias("date_from"), date_to.alias("date_to"),
        F.coalesce(date_from.isNotNull(), F.lit(False)).alias("valid"),
    )


def grid(requests: DataFrame) -> DataFrame:
    """One row per request and (exchange, symbol) pair, with its date range and interval.

    Lists are split on commas, trimmed, upper-cased, empties and repeats dropped. Each
    request row expands on its own (two explodes), so no join or shuffle is involved.
    """
    lb = lookback(requests)
    return lb.select(
        "request_id", "dataset",
        F.explode(clean_list("exchanges_list")).alias("exchange"),
        "tickers_list", "interval", "date_from", "date_to", "valid",
    ).select(
        "request_id", "dataset", "exchange",
        F.explode(clean_list("tickers_list")).alias("symbol"),
        "interval", "date_from", "date_to", "valid",
    )


def fetch_plan(wanted: DataFrame, bars: DataFrame) -> DataFrame:
    """The fewest fetches that bring every wanted weekday that no stored bar covers.

    ``wanted`` has (exchange, symbol, date_from, date_to). Missing days that follow each other, or
    have only a weekend between them, form one fetch: (exchange, symbol, date_from, date_to, n_days).
    """
    key = ["exchange", "symbol", "day"]
    ranges = wanted.where(F.col("date_from") <= F.col("date_to")).select("exchange", "symbol", "date_from", "date_to").distinct()
    days = ranges.select("exchange", "symbol", F.explode(F.sequence("date_from", "date_to")).alias("day"))
    days = days.where(F.weekday("day") < 5).distinct()
    held = bars.select("exchange", "symbol", utc_day(bar_time("date")).alias("day")).where("day IS NOT NULL").distinct()
    # Weekdays counted without weekends; 1970-01-05 was a Monday.
    since = F.unix_date("day") - F.lit(4)
    index = F.floor(since / 7) * 5 + F.weekday("day")
    order = Window.partitionBy("exchange", "symbol").orderBy("day")
    runs = days.join(held, key, "left_anti").withColumn("run", index - F.row_number().over(order))
    return runs.groupBy("exchange", "symbol", "run").agg(
        F.min("day").alias("date_from"), F.max("day").alias("date_to"), F.count("*").alias("n_days")).drop("run")


def select_bars(bars: DataFrame, wanted: DataFrame, date_col: str = "date") -> DataFrame:
    """Bars whose (exchange, symbol) some request names and whose UTC day lies in that
    request's range. A left semi join: each bar appears at most once, however many
    requests match."""
    w = wanted.select(
        F.col("exchange").alias("_ex"), F.col("symbol").alias("_sym"),
        F.col("date_from").alias("_from"), F.col("date_to").alias("_to"),
    )
    day = utc_day(bar_time(F.col(date_col)))
    cond = (
        (bars["exchange"] == w["_ex"]) & (bars["symbol"] == w["_sym"])
        & (day >= w["_from"]) & (day <= w["_to"])
    )
    return bars.join(w, cond, "left_semi")

"""Jobs that keep up with the bar lake: its change feed, its compaction, and figures for each period.

The lake holds every version of a bar that a load delivered, with the load time, by exchange and trade date. Rows
sharing (date, symbol, exchange) are versions of one bar. Each job reads only the partitions that it needs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from spreadscan.functions.columns import bar_time, utc_day, utf8
from spreadscan.operators import eod as E
from spreadscan.schemas import EOD_FIELDS, EOD_TABLE_SCHEMA, EOD_TEXT_FIELDS, INTRADAY_PRICE_FIELDS, INTRADAY_TABLE_SCHEMA
from spreadscan.session import work_dir
from spreadscan.sources import lake, progress, tables, topics
from spreadscan.sources.inputs import read_table

NUMBERS = [f for f in EOD_FIELDS if f not in EOD_TEXT_FIELDS]
INTRADAY_ORDER = ["loaded_at", *INTRADAY_PRICE_FIELDS]
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def daily_loads(bars: DataFrame) -> list[DataFrame]:
    """The rows of each UTC day of ``loaded_at``, oldest first, as nightly loads deliver them."""
    days = sorted(r[0] for r in bars.select(utc_day("loaded_at")).distinct().collect())
    return [bars.where(utc_day("loaded_at") == F.lit(day)) for day in days]


# --- change feed ---------------------------------------------------------------

def bar_changes(stored: DataFrame, batch: tuple) -> DataFrame:
    """The bar versions loaded in a range that say something new, with ``change`` 'new' or 'corrected'.

    A version is compared with the one before it, whenever that was loaded. Incomplete bars and bars without a
    readable date are left out; of versions with one load time the greatest by its numbers counts.
    """
    fresh = E.sendable(stored.where(progress.within(F.col("loaded_at"), batch)))
    touched = fresh.select("exchange", "trade_date").distinct()
    known = E.sendable(stored.where(F.col("loaded_at") <= F.lit(batch[2])).join(touched, ["exchange", "trade_date"], "left_semi"))
    versions = E.latest_version(known.select(*EOD_FIELDS, "loaded_at"), key=[*E.BAR_KEY, "loaded_at"], order=NUMBERS)
    values, before = F.struct(*NUMBERS), Window.partitionBy(*E.BAR_KEY).orderBy("loaded_at")
    change = F.when(F.lag(F.lit(1)).over(before).isNull(), "new").when(~values.eqNullSafe(F.lag(values).over(before)), "corrected")
    return versions.withColumn("change", change).where(
        F.col("change").isNotNull() & progress.within(F.col("loaded_at"), batch))


def send_changes(spark: SparkSession, lake_path: str, store: str, log: str, kafka: dict | None = None) -> bool:
    """Send what was stored or corrected since the last run to the topics ``eod.<exchange>``; False if nothing was.

    ``log`` remembers what was sent. A run that was stopped is repeated as a whole under its batch number, which a file store
    replaces; Kafka may receive those messages twice. Messages go out by load time, then by date.
    """
    stored = lake.scan(spark, lake_path, EOD_TABLE_SCHEMA)
    batch = progress.next_range(stored, log)
    if batch is None:
        return False
    value = F.to_json(F.struct(*EOD_FIELDS, "loaded_at", "change"), {"timestampFormat": TIME_FORMAT})
    records = bar_changes(stored, batch).select(F.concat(F.lit("eod."), "exchange").alias("topic"), F.col("symbol").alias("key"),
                                                value.alias("value"), "loaded_at", "date")
    topics.write_topics(records, store, kafka=kafka, order_col=["loaded_at", "date"], batch=batch[0])
    progress.close(spark, log, batch)
    return True


def read_changes(records: DataFrame) -> DataFrame:
    """Messages of :func:`send_changes` as typed rows."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EOD_TABLE_SCHEMA.fields)
    return records.select("topic", F.from_json(utf8("msg_value"), f"{fields}, change string", {"timestampFormat": TIME_FORMAT})
                          .alias("r")).select("topic", "r.*")


def lake_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages after filling a new lake with the stored loads, one by one, and sending the changes after each."""
    root = work_dir(spark, "change-feed")
    for load in daily_loads(read_table(spark, data_dir, "eod_bars")):
        lake.write(lake.prepare(load)[0], f"{root}/lake")
        send_changes(spark, f"{root}/lake", f"{root}/topics", f"{root}/sent")
    return read_changes(topics.read_topics(spark, f"{root}/topics"))


# --- compaction ------------------------------------------------------------------

def needed_versions(bars: DataFrame, keep_from: dt.datetime) -> DataFrame:
    """Rows without which a state of the lake from ``keep_from`` on couldn't be read; equal rows once."""
    old = F.col("loaded_at") < F.lit(keep_from)
    newest_old = F.max(F.when(old, F.col("loaded_at"))).over(Window.partitionBy(*E.BAR_KEY))
    return bars.distinct().withColumn("_newest_old", newest_old).where(
        ~old | (F.col("loaded_at") == F.col("_newest_old"))).drop("_newest_old")


def compact(spark: SparkSession, lake_path: str, schema, keep_from: dt.datetime) -> None:
    """Merge the files of each lake partition and drop bar versions that no state from ``keep_from`` on shows.

    Partitions with one file and no row to drop are left alone; finding them reads four narrow columns. Rows are sorted by symbol, so that a
    reader of few symbols can skip most of a file by its statistics. An interrupted run is finished by the next one.
    """
    tables.finish_replacing(spark, lake_path, lake.PARTITIONS)
    stored = lake.scan(spark, lake_path, schema)
    due = stored.select(*lake.PARTITIONS, "symbol", "date", "loaded_at", F.col("_metadata.file_path").alias("file")).groupBy(*lake.PARTITIONS).agg(
        (F.min("file") != F.max("file")).alias("several"),
        ((F.min("loaded_at") < F.lit(keep_from)) & (F.min("loaded_at") != F.max("loaded_at"))).alias("versions"),
        (F.count("*") > F.count_distinct(F.struct("symbol", "date", "loaded_at"))).alias("repeats"),
    ).where("several OR versions OR repeats").select(*[F.col(c).alias(f"_{c}") for c in lake.PARTITIONS])
    same = reduce(lambda a, b: a & b, [stored[c].eqNullSafe(due[f"_{c}"]) for c in lake.PARTITIONS])
    rows = needed_versions(stored.join(due, same, "left_semi"), keep_from)
    tables.replace(rows, lake_path, lake.PARTITIONS, sort_by=["symbol", "date", "loaded_at"])


def lake_compaction(spark: SparkSession, data_dir: str,
                    keep_from: dt.datetime = dt.datetime(2024, 3, 22, tzinfo=dt.timezone.utc)) -> DataFrame:
    """What a new intraday lake holds after the stored loads, one by one, and a compaction."""
    path = work_dir(spark, "intraday-lake")
    for load in daily_loads(read_table(spark, data_dir, "intraday_bars")):
        lake.write(lake.prepare(load)[0], path)
    compact(spark, path, INTRADAY_TABLE_SCHEMA, keep_from)
    return lake.scan(spark, path, INTRADAY_TABLE_SCHEMA).select(*INTRADAY_TABLE_SCHEMA.fieldNames())


# --- period figures ------------------------------------------------------------------

def daily_figures(bars: DataFrame) -> DataFrame:
    """Figures of each symbol, exchange and UTC day that add up to those of longer periods.

    ``bars`` has one version of each bar, and ``trade_date``. Volume is cumulative, so the day's latest one counts.
    """
    last_volume = F.max(F.when(F.col("volume").isNotNull(), F.struct(bar_time("date").alias("ts"), "volume")))
    return bars.groupBy("symbol", "exchange", "trade_date").agg(
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("last").alias("sum_last"), F.count("last").alias("n_last"),
        last_volume["volume"].alias("volume"))


def period_figures(days: DataFrame) -> DataFrame:
    """Daily figures combined for each day, week (from Monday) and month."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("trade_date", p).alias("period_start")) for p in ("week", "month")],
                     F.struct(F.lit("day").alias("period"), F.col("trade_date").alias("period_start")))
    return days.select("*", F.inline(starts)).groupBy("symbol", "exchange", "period", "period_start").agg(
        F.count("*").alias("n_days"), F.max("high").alias("max_price"), F.min("low").alias("min_price"),
        (F.max("high") - F.min("low")).alias("price_range"),
        F.try_divide(F.sum("sum_last"), F.sum("n_last")).alias("avg_price"), F.sum("volume").alias("total_volume"))


def update_figures(load: DataFrame, lake_path: str, days: tables.TableTarget, figures: tables.TableTarget,
                   rejects: tables.TableTarget) -> DataFrame:
    """Take a load of intraday bars into the lake and bring the period figures up to date; returns all figures.

    Only the exchange-days that the load touches are computed from bars; weeks and months are put together from stored
    daily figures. The figures equal those of one computation over all loads, and repeating a load changes nothing.
    Bars without a readable date or an exchange go to ``rejects`` with a reason.
    """
    spark = load.sparkSession
    rows, bad = lake.prepare(load)
    tables.merge(bad, rejects, key=INTRADAY_TABLE_SCHEMA.fieldNames(), order=[])
    lake.write(rows, lake_path)
    touched = rows.select("exchange", "trade_date").distinct()
    bars = lake.scan(spark, lake_path, INTRADAY_TABLE_SCHEMA).join(touched, ["exchange", "trade_date"], "left_semi")
    fresh = daily_figures(E.latest_version(bars, order=INTRADAY_ORDER))
    known = tables.merge(fresh, days, key=["symbol", "exchange", "trade_date"], order=[])
    # The days of every week and month that the load touches.
    reach = [F.trunc("trade_date", p).alias(p) for p in ("week", "month")]
    spans = touched.select("exchange", *reach).distinct().select("exchange", F.col("week").alias("_week"), F.col("month").alias("_month"))
    near = reduce(or_, [F.trunc("trade_date", p) == F.col(f"_{p}") for p in ("week", "month")])
    affected = known.join(spans, (known["exchange"] == spans["exchange"]) & near, "left_semi")
    # A period at the edge of that selection may lack days, so only touched periods are stored.
    whole = touched.select("exchange", F.inline(F.array(
        F.struct(F.lit("day").alias("period"), F.col("trade_date").alias("period_start")),
        *[F.struct(F.lit(p).alias("period"), F.trunc("trade_date", p).alias("period_start")) for p in ("week", "month")]))).distinct()
    result = period_figures(affected).join(whole, ["exchange", "period", "period_start"], "left_semi")
    return tables.merge(result, figures, key=["symbol", "exchange", "period", "period_start"], order=[])


def period_figures_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures after taking in the stored loads one by one."""
    root = work_dir(spark, "period-figures")
    figures = tables.TableTarget(path=f"{root}/figures", partition_by=["period", "period_start"])
    for load in daily_loads(read_table(spark, data_dir, "intraday_bars")):
        update_figures(load, f"{root}/lake", tables.TableTarget(path=f"{root}/days", partition_by=["trade_date"]), figures,
                       tables.TableTarget(path=f"{root}/rejects"))
    return tables.read(spark, figures).select("symbol", "exchange", "period", "period_start", "n_days", "max_price", "min_price",
                                              "price_range", "avg_price", "total_volume")

"""Jobs that move records between the topic store, the lake and result tables, and the
record codecs they use.

The stored ``feed_messages`` table is a topic store: (msg_key, msg_value, topic,
slot, msg_offset, msg_ts). Jobs that write records send them to a fresh store in
the shared checkpoint folder (or to Kafka when options are given) and return what
reading it back gives.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spreadscan.functions import messages as M
from spreadscan.functions.columns import bar_time, utc_day, utf8
from spreadscan.operators import eod as E
from spreadscan.operators import feed
from spreadscan.schemas import (EOD_FIELDS, EOD_SCHEMA, EOD_TABLE_SCHEMA, INTRADAY_FIELDS,
                                INTRADAY_PRICE_FIELDS, INTRADAY_TABLE_SCHEMA, PRICE_MESSAGE_FIELDS,
                                RESULT_MESSAGE_FIELDS)
from spreadscan.session import work_dir
from spreadscan.sources import lake, progress, tables, topics
from spreadscan.sources.inputs import read_table
from spreadscan.streaming.jobs import run_stream

log = logging.getLogger(__name__)

EOD_TOPIC = "eod.db"
RESULT_TOPIC = "arb.results"


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "feed_messages")


# --- codecs -------------------------------------------------------------------

def encode_eod_json(bars: DataFrame) -> DataFrame:
    """(key = symbol, value = JSON of the fifteen fields, nulls left out); works on streams."""
    return bars.select(F.col("symbol").alias("key"), M.json_value(EOD_FIELDS).alias("value"))


def decode_eod_json(records: DataFrame) -> DataFrame:
    """Fifteen typed EOD fields by name from JSON values; a non-object gives a row of nulls."""
    rec = F.from_json(utf8("msg_value"), EOD_SCHEMA)
    return records.select(rec.alias("r"), "slot", "msg_offset").select(
        *[F.col(f"r.{f}").alias(f) for f in EOD_FIELDS], "slot", "msg_offset"
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_eod_json(read_table(spark, data_dir, "eod_bars"))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = feed.distinct_records(feed.quote_records(_feed(spark, data_dir)))
    return feed.decode_records(recs)[0]


def json_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = feed.distinct_records(feed.quote_records(_feed(spark, data_dir)))
    return feed.decode_records(recs)[1]


def parse_price_messages(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Six positional fields into price message rows; other field counts are rejected."""
    text = utf8("msg_value")
    n = F.size(M.split_fields(text))
    base = records.select("topic", "slot", "msg_offset", text.alias("value"), n.alias("n_fields"))
    ok = base.where(F.col("n_fields") == 6).select("topic", "slot", "msg_offset",
                                                     *M.positional(F.col("value"), PRICE_MESSAGE_FIELDS))
    bad = base.where(F.coalesce(F.col("n_fields") != 6, F.lit(True))).select(
        "topic", "slot", "msg_offset", "value", F.lit("field_count").alias("reason"))
    return ok, bad


def price_message(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = feed.distinct_records(_feed(spark, data_dir).where(F.col("topic").startswith("pm.")))
    return parse_price_messages(recs)[0]


def parse_result_messages(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Six positional result fields into text and typed columns; other counts rejected."""
    text = utf8("msg_value")
    n = F.size(M.split_fields(text))
    base = records.select("*", text.alias("value"), n.alias("n_fields"))
    ok = base.where(F.col("n_fields") == 6).select("*", *M.positional(F.col("value"), RESULT_MESSAGE_FIELDS))
    bad = base.where(F.coalesce(F.col("n_fields") != 6, F.lit(True))).select(
        "topic", "slot", "msg_offset", "value", F.lit("field_count").alias("reason"))
    return ok, bad


def encode_result_messages(results: DataFrame) -> DataFrame:
    """Result rows with the six text fields back into positional text."""
    return results.select(M.encode_positional(RESULT_MESSAGE_FIELDS).alias("value"))


def arbitrage_message(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = feed.distinct_records(_feed(spark, data_dir).where(F.col("topic") == RESULT_TOPIC))
    ok, _ = parse_result_messages(recs)
    return ok.select(
        "slot", "msg_offset",
        *M.typed_result("price_diff_srcs", "price_diff_vals", "price_diff_prc", "batch_id", "date"),
        "ticker",
    ).select("slot", "msg_offset", "ts", "ticker", "exchange_a", "exchange_b", "price_a", "price_b",
             "spread_pct", "batch_id")


def price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday bars as nine text fields; numbers render as text that reads back exactly."""
    bars = read_table(spark, data_dir, "intraday_bars")
    return bars.select("date", "symbol", "exchange",
                       *[F.col(c).cast("string").alias(c) for c in INTRADAY_PRICE_FIELDS])


# --- topic store ----------------------------------------------------------------

def topic_scan(spark: SparkSession, data_dir: str, topic: str = "quotes.XKRN") -> DataFrame:
    recs = feed.distinct_records(topics.read_topics(spark, f"{data_dir}/feed_messages.parquet", [topic]))
    return recs.select(utf8("msg_key").alias("key"), utf8("msg_value").alias("value"), "topic", "slot",
                       "msg_offset", "msg_ts")


def topic_write(spark: SparkSession, data_dir: str, source: str = "quotes.XKRN", target: str = "replay.XKRN",
                store: str | None = None) -> DataFrame:
    """Copy one topic's records to a new topic and read the new topic back."""
    recs = feed.distinct_records(topics.read_topics(spark, f"{data_dir}/feed_messages.parquet", [source]))
    store = store or work_dir(spark, "topics")
    out = recs.select(F.lit(target).alias("topic"), F.col("msg_key").alias("key"), F.col("msg_value").alias("value"),
                      "msg_ts")
    topics.write_topics(out, store, order_col="msg_ts")
    back = topics.read_topics(spark, store, [target])
    return back.select("topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.topic_counts(_feed(spark, data_dir))


def topic_readback(spark: SparkSession, data_dir: str, preview_rows: int = 20, show: bool = True) -> DataFrame:
    """EOD topic decoded into typed bars; with ``show`` prints the count and a preview."""
    recs = feed.distinct_records(topics.read_topics(spark, f"{data_dir}/feed_messages.parquet", [EOD_TOPIC]))
    bars = decode_eod_json(recs)
    if show:
        obs = Observation("records")
        bars = bars.observe(obs, F.count(F.lit(1)).alias("n"))
        topic_preview(bars, preview_rows).show(preview_rows, truncate=False)
        log.info("records read from %s: %s", EOD_TOPIC, obs.get["n"])
    return bars


def topic_preview(bars: DataFrame, n: int = 20) -> DataFrame:
    return bars.orderBy("slot", "msg_offset").limit(n)


def db_to_topic_transfer(spark: SparkSession, data_dir: str, store: str | None = None,
                         kafka: dict | None = None) -> DataFrame:
    """Every stored EOD row to topic 'eod.db' as JSON keyed by symbol; rows read and written
    are counted during the same pass. Returns the records as sent."""
    bars = read_table(spark, data_dir, "eod_bars")
    obs = Observation("transfer")
    rec = encode_eod_json(bars).withColumn("topic", F.lit(EOD_TOPIC)).observe(obs, F.count(F.lit(1)).alias("n"))
    store = store or work_dir(spark, "topics")
    topics.write_topics(rec, store, kafka=kafka)
    log.info("eod table rows read and sent to %s: %s", EOD_TOPIC, obs.get.get("n"))
    back = topics.read_topics(spark, store, [EOD_TOPIC], kafka=kafka)
    return back.select("topic", utf8("msg_key").alias("key"), utf8("msg_value").alias("value"))


def publish_by_exchange(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Backfill complete EOD bars to one topic per exchange ('eod.<MIC>'), oldest first."""
    bars = E.latest_version(E.sendable(read_table(spark, data_dir, "eod_bars")))
    rec = bars.select(F.concat(F.lit("eod."), F.col("exchange")).alias("topic"), F.col("symbol").alias("key"),
                      M.json_value(EOD_FIELDS).alias("value"), "ts")
    store = store or work_dir(spark, "topics")
    topics.write_topics(rec, store, order_col="ts")
    return rec


def quote_feed_records(intraday: DataFrame, order: tuple[str, ...] = ("loaded_at",)) -> DataFrame:
    """Intraday bars with a price as quote-topic records: one ``quotes.<MIC>`` topic per
    exchange, keyed by symbol, the nine fields as JSON (nulls left out), and ``ts``."""
    bars = E.latest_version(intraday, order=order) if "loaded_at" in intraday.columns else intraday
    ok = bars.withColumn("ts", bar_time("date")).where(F.col("ts").isNotNull() & F.col("last").isNotNull())
    return ok.select(F.concat(F.lit("quotes."), F.col("exchange")).alias("topic"), F.col("symbol").alias("key"),
                     M.json_value(INTRADAY_FIELDS).alias("value"), "ts")


def exchange_feed_producer(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stored intraday bars with a price to one quote topic per exchange, oldest first."""
    rec = quote_feed_records(read_table(spark, data_dir, "intraday_bars"))
    store = store or work_dir(spark, "topics")
    topics.write_topics(rec, store, order_col="ts")
    return rec


# --- lake ---------------------------------------------------------------------

def lake_write(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Append EOD bars to the lake partitioned by exchange and trade date; return what is stored."""
    rows, _ = lake.prepare(read_table(spark, data_dir, "eod_bars"))
    path = path or work_dir(spark, "lake-eod")
    lake.write(rows, path)
    return lake.scan(spark, path, EOD_TABLE_SCHEMA).select(*EOD_TABLE_SCHEMA.fieldNames(), "trade_date")


def lake_scan(spark: SparkSession, data_dir: str, exchanges=("XKRN", "XHLD", "XFRN"),
              start: str = "2024-03-04", end: str = "2024-03-15", path: str | None = None) -> DataFrame:
    """Newest version of each stored bar in the chosen partitions."""
    if path is None:
        rows, _ = lake.prepare(read_table(spark, data_dir, "eod_bars"))
        path = work_dir(spark, "lake-eod")
        lake.write(rows, path)
    stored = lake.scan(spark, path, EOD_TABLE_SCHEMA, exchanges, start, end)
    return lake.newest(stored.select(*EOD_TABLE_SCHEMA.fieldNames()))


def union_batches(batches: list[DataFrame], schema=EOD_TABLE_SCHEMA) -> DataFrame:
    """Union by column name; no batches gives an empty frame with the full schema."""
    from functools import reduce

    from pyspark.sql import SparkSession as _S

    if not batches:
        return _S.getActiveSession().createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), [b.select(*schema.fieldNames()) for b in batches])


def union_of_daily_batches(spark: SparkSession, data_dir: str, staging: str | None = None) -> DataFrame:
    """EOD bars delivered as one batch per UTC day of loaded_at, combined again.

    The bars are written once, partitioned by load day, as separate loads would land;
    each batch then reads only its own folder, so the union reads the data once.
    """
    bars = read_table(spark, data_dir, "eod_bars")
    staging = staging or work_dir(spark, "daily-batches")
    bars.withColumn("load_day", utc_day("loaded_at")).write.partitionBy("load_day").parquet(staging)
    days = [r[0] for r in spark.read.parquet(staging).select("load_day").distinct().collect()]
    folder = {d: "__HIVE_DEFAULT_PARTITION__" if d is None else str(d) for d in days}
    batches = [
        spark.read.schema(EOD_TABLE_SCHEMA).parquet(f"{staging}/load_day={folder[d]}")
        for d in sorted(days, key=lambda d: (d is None, str(d)))
    ]
    return union_batches(batches)


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First rows in a fixed order: exchange, symbol, date, loaded_at, then the other columns."""
    bars = read_table(spark, data_dir, "eod_bars")
    lead = ["exchange", "symbol", "date", "loaded_at"]
    order = lead + [c for c in bars.columns if c not in lead]
    return bars.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


# --- result tables ------------------------------------------------------------

def jdbc_scan(spark: SparkSession, data_dir: str, exchanges=("XKRN", "XHLD"), start="2024-03-11",
              end="2024-03-15", target: tables.TableTarget | None = None) -> DataFrame:
    """EOD rows of chosen exchanges and days from the bar table; the filters reach the read."""
    if target is None:
        target = tables.TableTarget(path=work_dir(spark, "eod-table"))
        tables.append(read_table(spark, data_dir, "eod_bars"), target)
    t = tables.read(spark, target, schema=EOD_TABLE_SCHEMA)
    return t.where(F.col("exchange").isin(list(exchanges)) & date_prefix_between("date", start, end))


def date_prefix_between(col: str, start: str, end: str) -> F.Column:
    """The first len(start) characters of ``col`` lie in [start, end] (bounds of equal length).

    Written as a plain string range, which databases and Parquet statistics can use:
    the prefix is at most ``end`` exactly when the text sorts before ``end``'s successor.
    """
    successor = end[:-1] + chr(ord(end[-1]) + 1)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(successor))


def jdbc_append(spark: SparkSession, data_dir: str, target: tables.TableTarget | None = None) -> DataFrame:
    """Append EOD rows to an empty bar table and read the table back."""
    target = target or tables.TableTarget(path=work_dir(spark, "eod-table"))
    written = tables.append(read_table(spark, data_dir, "eod_bars"), target)
    log.info("eod rows appended to the bar table: %s", written)
    return tables.read(spark, target, schema=EOD_TABLE_SCHEMA)


def jdbc_keyed_merge(spark: SparkSession, data_dir: str, target: tables.TableTarget | None = None) -> DataFrame:
    """Upsert EOD rows on (date, symbol, exchange); rows with a null key are rejected."""
    bars = read_table(spark, data_dir, "eod_bars")
    keyed = bars.where(F.col("date").isNotNull() & F.col("symbol").isNotNull() & F.col("exchange").isNotNull())
    target = target or tables.TableTarget(path=work_dir(spark, "eod-table"))
    return tables.merge(keyed, target, key=E.BAR_KEY, order=E.VERSION_ORDER)


def transfer(spark: SparkSession, data_dir: str, target: tables.TableTarget | None = None) -> DataFrame:
    """Copy stored intraday bars into the bar table; source and target row counts agree."""
    src = read_table(spark, data_dir, "intraday_bars")
    target = target or tables.TableTarget(path=work_dir(spark, "intraday-table"))
    written = tables.append(src, target)
    log.info("intraday rows written to the bar table: %s", written)
    return tables.read(spark, target, schema=INTRADAY_TABLE_SCHEMA)


def transfer_new(src: DataFrame, target: tables.TableTarget, log_path: str) -> int | None:
    """Copy only the rows of ``src`` loaded since the last run, as noted in ``log_path``; returns the new part's number.

    A run that broke off is repeated in full and replaces what it had copied. Rows without a load time can't be
    told apart later, so only the first run copies them. Returns None if nothing is new.
    """
    batch = progress.next_range(src, log_path)
    if batch is None:
        return None
    number, after, _ = batch
    fresh = progress.within(F.col("loaded_at"), batch)
    tables.write_part(src.where(fresh | F.col("loaded_at").isNull() if after is None else fresh), target, number)
    progress.close(src.sparkSession, log_path, batch)
    return number


def result_writer(spark: SparkSession, data_dir: str, target: tables.TableTarget | None = None) -> DataFrame:
    """Result-topic messages upserted into the results table on (date, ticker, price_diff_srcs)."""
    target = target or tables.TableTarget(path=work_dir(spark, "results-table"))
    rejects = tables.TableTarget(path=work_dir(spark, "results-rejects"))
    return store_results(_feed(spark, data_dir).where(F.col("topic") == RESULT_TOPIC), target, rejects)


def store_results(records: DataFrame, target: tables.TableTarget, rejects: tables.TableTarget) -> DataFrame:
    """Upsert result messages, the latest for each key, and keep malformed ones apart. Repeated records change nothing."""
    ok, bad = parse_result_messages(records)
    tables.merge(bad, rejects, key=["topic", "slot", "msg_offset"], order=[])
    rows = ok.select(*RESULT_MESSAGE_FIELDS, "msg_ts", "slot", "msg_offset")
    merged = tables.merge(rows, target, key=["date", "ticker", "price_diff_srcs"], order=["msg_ts", "slot", "msg_offset"])
    return merged.select(*RESULT_MESSAGE_FIELDS)


def stream_results(spark: SparkSession, store: str, checkpoint: str, target: tables.TableTarget,
                   rejects: tables.TableTarget, topic: str = RESULT_TOPIC, kafka: dict | None = None,
                   available_now: bool = True):
    """The same as a running job from the result topic; a restart goes on from ``checkpoint``."""
    stream = topics.stream_topics(spark, store, [topic], kafka)

    def sink(batch: DataFrame, batch_id: int):
        store_results(batch, target, rejects)

    return run_stream(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now)

"""Runnable streaming jobs: source -> quote cleaning -> comparison -> sinks.

Every job takes a checkpoint folder, so a restart resumes where it stopped. Sinks
are exactly-once where the target allows it: file sinks through the checkpoint,
tables through a keyed merge per micro-batch (a replayed batch changes nothing),
topic stores in files replace a repeated batch, and Kafka gets it again with the same batch id in each message.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscan.functions import messages as M
from spreadscan.functions.columns import utc_day, utc_text
from spreadscan.sources import tables, topics
from spreadscan.streaming import arbitrage as A
from spreadscan.streaming import quotes as Q

LATE_METRIC = "late_quotes"
log = logging.getLogger(__name__)


def run_stream(writer, available_now: bool = True):
    """Start a stream; with ``available_now`` wait until it has read what is there."""
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def clean_quotes(spark: SparkSession, store: str, exchanges, kafka: dict | None = None,
                 lateness: int = Q.LATENESS_MINUTES, minutes: int = Q.WINDOW_MINUTES) -> DataFrame:
    """De-duplicated quotes of the chosen exchanges; late ones are counted in the
    query's observed metrics and then dropped."""
    d = Q.distinct_quotes(Q.subscribe(spark, store, exchanges, lateness, minutes, kafka), minutes)
    counted = d.observe(LATE_METRIC, F.count(F.when(Q.late_flag(lateness, minutes), F.lit(1))).alias("n_late"))
    return Q.on_time(counted, lateness, minutes)


def write_files(stream: DataFrame, path: str, checkpoint: str, partition_by=None, available_now=True):
    """Append-mode file sink; the checkpoint makes it exactly once."""
    w = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return run_stream(w.outputMode("append"), available_now)


def result_messages(results: DataFrame, exchange_a: str, exchange_b: str, batch_id: int) -> DataFrame:
    """Arbitrage rows as positional result messages keyed by symbol."""
    fields = [
        utc_text("window_start").alias("date"), F.col("symbol").alias("ticker"),
        F.lit(f"{exchange_a}/{exchange_b}").alias("price_diff_srcs"),
        F.concat(M.fixed6("price_a"), F.lit("/"), M.fixed6("price_b")).alias("price_diff_vals"),
        M.fixed6("spread_pct").alias("price_diff_prc"), F.lit(str(batch_id)).alias("batch_id"),
    ]
    return results.select(*fields)


def arbitrage_to_sinks(results: DataFrame, checkpoint: str, exchange_a: str, exchange_b: str,
                       result_path: str | None = None, topic_store: str | None = None,
                       result_topic: str = "arb.out", table: tables.TableTarget | None = None,
                       show: bool = False, kafka: dict | None = None, available_now: bool = True):
    """One foreachBatch sink feeding the console, a file copy of the results, the result
    topic and a keyed results table from the same micro-batch."""

    def sink(batch: DataFrame, batch_id: int):
        batch.persist()
        try:
            if show:
                batch.show(truncate=False)
            if result_path:
                batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                    f"{result_path}/batch_id={batch_id}")
            msgs = result_messages(batch, exchange_a, exchange_b, batch_id)
            if topic_store or kafka:
                rec = msgs.select(F.lit(result_topic).alias("topic"), F.col("ticker").alias("key"),
                                  M.encode_positional(["date", "ticker", "price_diff_srcs", "price_diff_vals",
                                                       "price_diff_prc", "batch_id"]).alias("value"))
                topics.write_topics(rec, topic_store, kafka=kafka, batch=batch_id)
            if table is not None:
                # ``day`` lets a Parquet results table be partitioned by day, so a batch
                # rewrites only the days it touches.
                rows = msgs.withColumn("batch_no", F.lit(batch_id)).withColumn("day", F.substring("date", 1, 10))
                tables.merge(rows, table, key=["date", "ticker", "price_diff_srcs"], order=["batch_no"])
        finally:
            batch.unpersist()

    w = results.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("append")
    q = run_stream(w, available_now)
    if available_now:
        log.info("quotes dropped as late: %s; rows dropped by watermark: %s", late_count(q), dropped_by_watermark(q))
    return q


def arbitrage_stream(spark: SparkSession, store: str, currencies: DataFrame, rates: DataFrame,
                     exchange_a: str, exchange_b: str, minutes: int = 15, lateness: int = 30,
                     kafka: dict | None = None) -> DataFrame:
    """Non-zero spreads per window between two exchange feeds, as a stream."""
    q = clean_quotes(spark, store, [exchange_a, exchange_b], kafka, lateness, minutes)
    paired = A.pair_windows(A.convert(q, currencies, rates), exchange_a, exchange_b, minutes)
    return A.spreads(paired, exchange_a, exchange_b)


def multi_pair_stream(spark: SparkSession, store: str, exchanges, currencies: DataFrame, rates: DataFrame,
                      minutes: int = 15, lateness: int = 30, kafka: dict | None = None,
                      pick: list[str] = A.PICK, digits: int | None = 6) -> DataFrame:
    """Non-zero spreads for every exchange pair quoting a symbol in a window, in one job; percentages have
    ``digits`` decimals (None: all)."""
    q = clean_quotes(spark, store, exchanges, kafka, lateness, minutes)
    per = A.exchange_windows(A.convert(q, currencies, rates), pick)
    pairs = A.pair_report(A.all_pairs(per))
    return pairs if digits is None else pairs.withColumn("spread_pct", F.round("spread_pct", digits))


def interval_bar_stream(spark: SparkSession, store: str, exchanges, minutes: int = 15, lateness: int = 30,
                        kafka: dict | None = None) -> DataFrame:
    return A.interval_bars(clean_quotes(spark, store, exchanges, kafka, lateness, minutes), minutes)


def late_quotes(lake: DataFrame, minutes: int = 15, lateness: int = 30) -> DataFrame:
    """Quotes that came too late for the comparison, per topic and UTC day, from the quote lake.

    The lake holds each message once with its broker time, so the report doesn't depend on how the
    stream was cut into micro-batches.
    """
    return Q.late_report(Q.late(lake, lateness, minutes))


def archive_batch(batch: DataFrame, lake_path: str, partition_by=("exchange", "trade_date")) -> None:
    """Add one micro-batch of quotes, each (topic, message) once, to the quote lake.

    Only messages the lake does not hold yet are appended, so a replayed batch adds
    nothing and stored files are never rewritten on the common path. Stored copies are
    looked up within the batch's quote-time range (copies share their quote time) and
    touched partitions only. If a message arrives again with a lower (slot, msg_offset)
    than the stored copy, the touched partitions are merged instead (rare).
    """
    from pyspark.errors import AnalysisException

    from spreadscan.operators.quotes import record_rank

    spark = batch.sparkSession
    parts = list(partition_by)
    try:
        stored = spark.read.schema(batch.schema).parquet(lake_path)
    except AnalysisException:
        stored = None
    if stored is None:
        # Nothing to compare with, so the quotes are used once and need no cached copy.
        batch.hint("rebalance", *parts).write.mode("append").partitionBy(*parts).parquet(lake_path)
        return
    rows = batch.persist()
    try:
        lo, hi = rows.agg(F.min("ts"), F.max("ts")).first()
        if lo is None:
            return
        key = ["topic", "msg_value"]
        held = (stored.where(F.col("ts").between(lo, hi)).join(rows.select(*parts).distinct(), parts, "left_semi")
                .select(*key, record_rank().alias("held_rank")))
        # Stored copies, few as a rule, are kept so that the lake is searched only once.
        found = rows.join(held, key).select(*key, (record_rank() < F.col("held_rank")).alias("is_lower")).persist()
        try:
            if not found.where("is_lower").isEmpty():
                tables.merge(rows, tables.TableTarget(path=lake_path, partition_by=parts), key=key,
                             order=["-slot", "-msg_offset"])
                return
            new = rows.join(found, key, "left_anti")
            new.hint("rebalance", *parts).write.mode("append").partitionBy(*parts).parquet(lake_path)
        finally:
            found.unpersist()
    finally:
        rows.unpersist()


def archive_quotes(spark: SparkSession, store: str, exchanges, lake_path: str, checkpoint: str,
                   kafka: dict | None = None, available_now: bool = True):
    """Every usable quote, late ones included, into the lake by exchange and trade date,
    each (topic, message) once with its lowest (slot, msg_offset). Replaying a batch after
    a restart changes nothing, and no watermark limits how late a quote may come."""
    from spreadscan.operators.quotes import all_quotes_from_feed
    from spreadscan.sources.topics import stream_topics

    recs = stream_topics(spark, store, [f"quotes.{m}" for m in exchanges], kafka)

    def sink(batch: DataFrame, batch_id: int):
        archive_batch(all_quotes_from_feed(batch).withColumn("trade_date", utc_day("ts")), lake_path)

    w = recs.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run_stream(w, available_now)


def dropped_by_watermark(query) -> int:
    """Rows the state operators dropped as later than the watermark, over a finished run."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) if isinstance(p, dict) else []:
            total += int(op.get("numRowsDroppedByWatermark", 0))
    return total


def late_count(query) -> int:
    """Late quotes counted by :func:`clean_quotes` over a finished run."""
    total = 0
    for p in query.recentProgress:
        m = (p.get("observedMetrics") or {}).get(LATE_METRIC) if isinstance(p, dict) else None
        if m is None and hasattr(p, "observedMetrics"):
            m = p.observedMetrics.get(LATE_METRIC)
        if m:
            total += int(m["n_late"] if isinstance(m, dict) else m[0])
    return total


def spread_alert_stream(spark: SparkSession, store: str, currencies: DataFrame, rates: DataFrame,
                        exchange_a: str, exchange_b: str, min_windows: int = 2, min_abs_pct: float = 0.1,
                        minutes: int = 15, lateness: int = 30, kafka: dict | None = None) -> DataFrame:
    """Arbitrage episodes long and wide enough to act on, as a stream, with the exchange to buy on."""
    q = clean_quotes(spark, store, [exchange_a, exchange_b], kafka, lateness, minutes)
    paired = A.pair_windows(A.convert(q, currencies, rates), exchange_a, exchange_b, minutes)
    ep = A.episodes(paired, minutes)
    return ep.where((F.col("n_windows") >= min_windows) & (F.col("max_abs_pct") >= min_abs_pct)).withColumn(
        "buy_exchange", F.when(F.col("sign") > 0, F.lit(exchange_b)).otherwise(F.lit(exchange_a)))

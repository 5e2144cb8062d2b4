"""Replay of stored intraday bars through the live chain: exchange topics, comparison, result topic, results table.

Each stage has its own checkpoint and can be stopped and started again by itself. A replay
that is repeated changes nothing: bars sent again belong to closed windows, and results sent again meet
their own keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscan.functions import messages as M
from spreadscan.functions.columns import utc_text
from spreadscan.operators import enrich
from spreadscan.plans import transport
from spreadscan.sources import tables, topics
from spreadscan.streaming import jobs

PAIR_TOPIC = "arb.pairs"


def publish_bars(bars: DataFrame, store: str, kafka: dict | None = None) -> None:
    """Send the latest load of every priced bar to its exchange's quote topic, oldest first."""
    priced = transport.quote_feed_records(bars.where(F.col("exchange").isNotNull()), order=("loaded_at", "last"))
    topics.write_topics(priced, store, kafka=kafka, order_col="ts")


def compare_feeds(spark: SparkSession, store: str, exchanges: list[str], exchange_currencies: DataFrame,
                  fx_rates: DataFrame, checkpoint: str, result_store: str, kafka: dict | None = None,
                  available_now: bool = True):
    """Stream every exchange pair's price differences into the result topic.

    An exchange's rows without a currency, and a currency's rows without a rate, don't matter. Of bars
    of one instant the higher price counts. Numbers are written so that they read back exactly.
    """
    currencies = enrich.currency_lookup(exchange_currencies.where(F.trim("currency") != ""))
    rates = enrich.rate_lookup(fx_rates.where(F.col("rate").isNotNull()))
    pairs = jobs.multi_pair_stream(spark, store, exchanges, currencies, rates, kafka=kafka,
                                   pick=["ts", "price", "price_base"], digits=None)

    def sink(batch: DataFrame, batch_id: int):
        fields = [utc_text("window_start"), F.col("symbol"), F.concat_ws("/", "exchange_a", "exchange_b"),
                  F.concat_ws("/", F.col("price_a").cast("string"), F.col("price_b").cast("string")),
                  F.col("spread_pct").cast("string"), F.lit(batch_id)]
        topics.write_topics(batch.select(F.lit(PAIR_TOPIC).alias("topic"), F.col("symbol").alias("key"),
                                         M.encode_positional(fields).alias("value")), result_store, kafka=kafka)

    return jobs.run_stream(pairs.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now)


def store_pairs(spark: SparkSession, result_store: str, checkpoint: str, target: tables.TableTarget,
                rejects: tables.TableTarget, kafka: dict | None = None, available_now: bool = True):
    """Stream the result topic into the results table; malformed messages go to ``rejects``."""
    return transport.stream_results(spark, result_store, checkpoint, target, rejects, PAIR_TOPIC, kafka, available_now)


def stored_pairs(spark: SparkSession, target: tables.TableTarget) -> DataFrame:
    """The results table with typed columns."""
    typed = tables.read(spark, target).select(
        "ticker", *M.typed_result("price_diff_srcs", "price_diff_vals", "price_diff_prc", "batch_id", "date"))
    return typed.select(F.col("ts").alias("window_start"), F.col("ticker").alias("symbol"), "exchange_a", "exchange_b",
                        "price_a", "price_b", "spread_pct")

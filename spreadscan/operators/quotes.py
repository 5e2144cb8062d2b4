"""Trade quotes from the ``quotes.<MIC>`` topics.

A quote message is a JSON object with ``date`` (to the second, with offset),
``symbol``, ``exchange``, ``open``, ``high``, ``low``, ``last`` (the trade price)
and ``volume``. The analytics use ``last`` as the price.

Every function here is a projection or filter except :func:`by_message` and
:func:`distinct_messages`, which shuffle on (topic, message bytes) so that dump copies
and at-least-once re-sends of a message count once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadscan.functions.columns import bar_time, is_utf8, utf8
from spreadscan.schemas import QUOTE_MESSAGE_SCHEMA

QUOTE_TOPIC_PREFIX = "quotes."
#: Records that one task compares at a time; they take some 100 MB.
PARTITION_RECORDS = 250_000


def quote_records(feed: DataFrame, prefix: str = QUOTE_TOPIC_PREFIX) -> DataFrame:
    """Records of the quote topics; the prefix filter reaches the Parquet scan."""
    return feed.where(F.col("topic").startswith(prefix))


def decode_quotes(records: DataFrame) -> DataFrame:
    """Add ``q`` (the message parsed by name into the quote fields) and ``is_object``.

    One parse per message: the text is read as the JSON array ``[text]``. Exactly one
    non-null element means the text was exactly one JSON object; joined objects, cut-off
    text, trailing characters and non-objects all fail that test. The parse sits inside a
    one-row generator, so the optimizer cannot copy it into every later predicate.
    Text with a "]" could end the array itself, so it must also read as the value of an object.
    """
    text = utf8("msg_value")
    arr = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(QUOTE_MESSAGE_SCHEMA))
    parsed = F.struct(arr.alias("a"))
    whole = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string")["v"].isNotNull()
    one = (F.size(F.col("a")) == 1) & F.col("a")[0].isNotNull() & F.when(F.contains(text, F.lit("]")), whole).otherwise(True)
    return (
        records.select("*", F.inline(F.array(parsed)))
        .withColumn("is_object", F.coalesce(is_utf8("msg_value") & one, F.lit(False)))
        .withColumn("q", F.when(F.col("is_object"), F.col("a")[0]))
        .drop("a")
    )


def usable_quotes(records: DataFrame) -> DataFrame:
    """Quotes the comparison can use: a JSON object with a parsable date, symbol,
    exchange and a positive ``last``.

    Output keeps the record coordinates (topic, slot, msg_offset, msg_ts, msg_value)
    and adds symbol, exchange, ts, price (= last) and volume.
    """
    d = decode_quotes(records)
    return (
        d.select(
            "topic", "slot", "msg_offset", "msg_ts", "msg_value", "is_object",
            F.col("q.symbol").alias("symbol"),
            F.col("q.exchange").alias("exchange"),
            bar_time(F.col("q.date")).alias("ts"),
            F.col("q.last").alias("price"),
            F.col("q.volume").alias("volume"),
        )
        .where(
            F.col("is_object")
            & F.col("ts").isNotNull()
            & F.col("symbol").isNotNull()
            & F.col("exchange").isNotNull()
            & (F.col("price") > 0)
        )
        .drop("is_object")
    )


def record_rank() -> F.Column:
    """The record coordinates (slot, msg_offset) as one exact decimal that orders like the pair.

    slot * 2e19 + offset: any bigint offset lies within 2e19 of another, so a lower slot
    always ranks first. Scalar min_by over it plans as a hash aggregate.
    """
    step = F.expr("CAST(20000000000000000000 AS DECIMAL(20,0))")
    return F.col("slot").cast("decimal(10,0)") * step + F.col("msg_offset").cast("decimal(20,0)")


def by_message(records: DataFrame, n_records: int) -> DataFrame:
    """Deal ``records`` to partitions by message, more of them the more records there are.

    Copies of a message meet in one partition, while the memory that a task needs stays the same for a
    longer feed. A feed that needs no more tasks than run at a time is left to adaptive execution, which
    would otherwise join partitions until one task holds several times as many records.
    """
    n = -(-n_records // PARTITION_RECORDS)
    at_a_time = records.sparkSession.sparkContext.defaultParallelism
    return records.repartition(*([n] if n > at_a_time else []), "topic", "msg_value")


def distinct_messages(records: DataFrame) -> DataFrame:
    """One row per (topic, msg_value): the copy with the lowest (slot, msg_offset).

    Dump copies and re-sends carry the same bytes, so everything parsed from the value
    is identical and rides along as part of the key. Records that :func:`by_message` has dealt
    are compared where they are; the message bytes are hashed, so a hot symbol spreads over all partitions.
    """
    coords = ("slot", "msg_offset", "msg_ts")
    keys = [c for c in records.columns if c not in coords + ("msg_key",)]
    r = record_rank()
    out = records.groupBy(*keys).agg(*[F.min_by(c, r).alias(c) for c in coords])
    first = ["topic", "slot", "msg_offset", "msg_ts", "msg_value"]
    return out.select(*first, *[c for c in keys if c not in first])


def quotes_from_feed(feed: DataFrame) -> DataFrame:
    """Usable quotes of every quote topic, each message once (lowest slot and offset kept).

    Messages are parsed before the de-duplication shuffle, so later filters on parsed
    fields (an exchange pair, a time range) are applied before any row is shuffled.
    """
    return distinct_messages(by_message(usable_quotes(quote_records(feed)), feed.count()))


def all_quotes_from_feed(feed: DataFrame) -> DataFrame:
    """The same quotes for reports on every exchange, where no later filter could spare the shuffle a row.

    Only the raw records are shuffled. Each message is then parsed once, however often it was sent, and
    in as many tasks as the shuffle has partitions.
    """
    return usable_quotes(distinct_messages(by_message(quote_records(feed), feed.count())))

"""Message topics: batch and streaming reads and writes of (key, value, topic) records.

Two transports share one record layout. With Kafka options (``kafka.bootstrap.servers``)
the Kafka source and sink are used. Otherwise a topic store is a Parquet folder
partitioned by topic, read with Spark's file source; offsets there are positions
within a slot assigned at write time.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadscan.schemas import TOPIC_RECORD_SCHEMA


def read_topics(spark: SparkSession, store: str, topics=None, kafka: dict | None = None) -> DataFrame:
    """All records of ``topics`` (all topics if None) from the earliest offset, in batch."""
    if kafka:
        r = spark.read.format("kafka").options(**kafka).option("startingOffsets", "earliest")
        r = r.option("subscribe", ",".join(topics)) if topics else r.option("subscribePattern", ".*")
        return r.load().select(
            F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), "topic",
            F.col("partition").alias("slot"), F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_ts"),
        )
    df = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(store).select(*TOPIC_RECORD_SCHEMA.fieldNames())
    return df.where(F.col("topic").isin(list(topics))) if topics else df


def stream_topics(spark: SparkSession, store: str, topics=None, kafka: dict | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The same records as an unbounded stream.

    On the file transport each named topic is read from its own ``topic=<name>``
    folder, so a subscriber lists only its topic's files.
    """
    if kafka:
        r = spark.readStream.format("kafka").options(**kafka).option("startingOffsets", "earliest")
        r = r.option("subscribe", ",".join(topics)) if topics else r.option("subscribePattern", ".*")
        return r.load().select(
            F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), "topic",
            F.col("partition").alias("slot"), F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_ts"),
        )
    schema = T.StructType([f for f in TOPIC_RECORD_SCHEMA.fields if f.name != "topic"])

    def one(path):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(path)

    if not topics:
        r = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(store)
    parts = [one(f"{store.rstrip('/')}/topic={t}").withColumn("topic", F.lit(t)) for t in topics]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*TOPIC_RECORD_SCHEMA.fieldNames())


def as_records(df: DataFrame, n_slots: int = 8, order_col: str | list[str] | None = None, first_offset: int = 0) -> DataFrame:
    """Give (topic, key, value[, time]) rows topic-store coordinates, offsets from ``first_offset`` on.

    Records of one key land in one slot (hash of the key; null keys spread by value).
    Offsets grow with ``order_col`` (the time, and what orders records of one time), if given: a range shuffle on the time (and on the value, so that
    one instant can't fill a task) orders the rows globally, and ``monotonically_increasing_id`` numbers them without a
    single-task pass, so a hot topic or key never funnels through one task.
    """
    key_b = F.col("key").cast("binary")
    val_b = F.col("value").cast("binary")
    slot = F.pmod(F.xxhash64(F.coalesce(key_b, val_b)), F.lit(n_slots)).cast("int")
    time, *then = [order_col] if isinstance(order_col, str) else order_col or [None]
    ts = F.col(time) if time else F.current_timestamp()
    rec = df.select(key_b.alias("msg_key"), val_b.alias("msg_value"), "topic", slot.alias("slot"),
                    ts.cast("timestamp").alias("msg_ts"), *[F.col(c).alias(f"_{c}") for c in then])
    if order_col:
        order = ["msg_ts", *[f"_{c}" for c in then]]
        rec = rec.repartitionByRange(*order, F.xxhash64("msg_value")).sortWithinPartitions(*order)
    return rec.withColumn("msg_offset", F.monotonically_increasing_id() + F.lit(first_offset)).select(
        "msg_key", "msg_value", "topic", "slot", "msg_offset", "msg_ts"
    )


def _next_offset(spark: SparkSession, store: str, batch: int | None = None) -> int:
    """One more than the highest stored offset (of earlier batches), from the Parquet statistics; 0 for a new store."""
    try:
        stored = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(store)
        earlier = stored if batch is None else stored.where(F.col("batch") < batch)
        last = earlier.agg(F.max("msg_offset")).first()[0]
    except AnalysisException:
        return 0
    return 0 if last is None else last + 1


def write_topics(df: DataFrame, store: str, kafka: dict | None = None, n_slots: int = 8,
                 order_col: str | list[str] | None = None, batch: int | None = None) -> None:
    """Send (topic, key, value) rows; within a topic, records go out in ``order_col`` order.

    With a ``batch`` number, a file store keeps the rows in a folder of their own. Sending the same batch again after
    a failure replaces it, so nothing is repeated. Such a store takes only numbered batches.
    Kafka receives a repeated batch again.
    """
    if kafka:
        out = df.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        if order_col:
            # Kafka keeps the order of each key's slot, so slots of a topic are sent side by side.
            slot = F.pmod(F.xxhash64(F.coalesce(F.col("key").cast("binary"), F.col("value").cast("binary"))), F.lit(n_slots))
            out = df.repartition("topic", slot).sortWithinPartitions(order_col).select(
                "topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        out.write.format("kafka").options(**kafka).save()
        return
    if batch is not None:
        recs = as_records(df, n_slots, order_col, _next_offset(df.sparkSession, store, batch))
        recs.write.mode("overwrite").partitionBy("topic").parquet(f"{store.rstrip('/')}/batch={batch}")
        return
    recs = as_records(df, n_slots, order_col, _next_offset(df.sparkSession, store))
    recs.write.mode("append").partitionBy("topic").parquet(store)

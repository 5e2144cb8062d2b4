"""Avro-framed topic records of end-of-day bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscan.functions.avro import from_avro_value, to_avro_value
from spreadscan.schemas import EOD_FIELDS, EOD_SCHEMA
from spreadscan.sources.inputs import read_table


def encode_bars(bars: DataFrame, schema_id: int | None = None) -> DataFrame:
    """(key = symbol, value = Avro bytes of the fifteen fields[, with registry header])."""
    return bars.select(F.col("symbol").alias("key"), to_avro_value(EOD_SCHEMA, schema_id).alias("value"))


def decode_bars(values: DataFrame, header: bool = True) -> tuple[DataFrame, DataFrame]:
    """(decoded bars, rejects with the raw value and the reason)."""
    d = values.select("value", from_avro_value(F.col("value"), EOD_SCHEMA, header).alias("d"))
    ok = d.where(F.col("d.error").isNull()).select(*[F.col(f"d.r.{f}").alias(f) for f in EOD_FIELDS])
    bad = d.where(F.col("d.error").isNotNull()).select("value", F.col("d.error").alias("reason"))
    return ok, bad


def avro_encode(spark: SparkSession, data_dir: str, schema_id: int | None = None) -> DataFrame:
    return encode_bars(read_table(spark, data_dir, "eod_bars").select(*EOD_FIELDS), schema_id)

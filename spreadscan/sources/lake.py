"""The Parquet lake of market data: partitioned by exchange and trade date.

Loads append with their load time; readers pick the newest version of each bar.
Overwriting a partition would erase symbols absent from a load, so plain writes
never overwrite.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadscan.functions.columns import bar_time, utc_day
from spreadscan.operators.eod import latest_version

PARTITIONS = ["exchange", "trade_date"]


def prepare(bars: DataFrame, date_col: str = "date") -> tuple[DataFrame, DataFrame]:
    """(storable rows with trade_date, rejected rows with reason)."""
    ts = bar_time(date_col)
    reason = F.when(F.col("exchange").isNull(), F.lit("no_exchange")).when(ts.isNull(), F.lit("bad_date"))
    r = bars.withColumn("trade_date", utc_day(ts)).withColumn("reason", reason)
    return r.where(F.col("reason").isNull()).drop("reason"), r.where(F.col("reason").isNotNull()).drop("trade_date")


def write(bars: DataFrame, path: str) -> None:
    """Append rows (with trade_date) to the lake, partitioned by exchange and trade date."""
    bars.hint("rebalance", *PARTITIONS).write.mode("append").partitionBy(*PARTITIONS).parquet(path)


def lake_schema(data_schema: T.StructType) -> T.StructType:
    """Schema of stored rows; partition columns typed explicitly so values keep their text."""
    fields = [f for f in data_schema.fields if f.name not in PARTITIONS]
    return T.StructType(fields + [T.StructField("exchange", T.StringType()),
                                  T.StructField("trade_date", T.DateType())])


def scan(spark: SparkSession, path: str, schema: T.StructType, exchanges=None, start=None, end=None) -> DataFrame:
    """Stored rows of the chosen exchanges and trade dates; the filters prune partitions."""
    df = spark.read.schema(lake_schema(schema)).option("basePath", path).parquet(path)
    if exchanges is not None:
        df = df.where(F.col("exchange").isin(list(exchanges)))
    if start is not None:
        df = df.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("trade_date") <= F.lit(end).cast("date"))
    return df


def newest(bars: DataFrame) -> DataFrame:
    """Newest stored version of each bar."""
    return latest_version(bars)

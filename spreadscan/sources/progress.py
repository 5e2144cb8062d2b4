"""What a repeated job has already handled: ranges of load times, planned before the work and closed after it."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "batch long, after timestamp, upto timestamp, done boolean"


def _log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException:  # the first run
        return spark.createDataFrame([], SCHEMA)


def next_range(stored: DataFrame, path: str, column: str = "loaded_at") -> tuple[int, dt.datetime | None, dt.datetime] | None:
    """(batch, after, upto) of the next work on ``stored``, or None if there is nothing new.

    A range that was planned but never closed comes again, with the same batch number. Otherwise the range reaches from the last
    one's end (None at first) to the newest load.
    """
    spark = stored.sparkSession
    # Timestamps stay in Spark until the end: only their order matters here.
    last = _log(spark, path).groupBy("batch", "after", "upto").agg(F.max("done").alias("done")).orderBy(F.desc("batch")).first()
    if last and not last.done:
        return last.batch, last.after, last.upto
    fresh = stored if last is None else stored.where(F.col(column) > F.lit(last.upto))
    upto = fresh.agg(F.max(column)).first()[0]
    if upto is None:
        return None
    batch = (last.batch + 1 if last else 0), (last.upto if last else None), upto
    spark.createDataFrame([(*batch, False)], SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return batch


def close(spark: SparkSession, path: str, batch: tuple[int, dt.datetime | None, dt.datetime]) -> None:
    """Note that the work on a range is complete."""
    spark.createDataFrame([(*batch, True)], SCHEMA).coalesce(1).write.mode("append").parquet(path)


def within(column: F.Column, batch: tuple[int, dt.datetime | None, dt.datetime]) -> F.Column:
    """True for load times inside the range."""
    _, after, upto = batch
    return (column <= F.lit(upto)) & (F.lit(True) if after is None else column > F.lit(after))

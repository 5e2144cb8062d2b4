"""Intermediate tables on shared storage."""

from pyspark.sql import DataFrame

from spreadscan.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps survive lost executors without repeating earlier ones.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

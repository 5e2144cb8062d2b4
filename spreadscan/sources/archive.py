"""Raw API page archive: every body kept as text so it can be parsed again later
without spending API requests. Stored as JSON lines (one page per line, line breaks
inside bodies escaped), so a pretty-printed body reads back character for character.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date_from", T.StringType()),
    T.StructField("date_to", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_limit", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def write_archive(pages: DataFrame, path: str) -> None:
    """Append pages with a body to the archive, partitioned by dataset."""
    cols = [f.name for f in ARCHIVE_SCHEMA.fields]
    pages.where("body is not null").select(*cols).write.mode("append").option(
        "timestampFormat", TS_FORMAT).option("ignoreNullFields", "false").partitionBy("dataset").json(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived pages, with the exact bodies."""
    cols = [f.name for f in ARCHIVE_SCHEMA.fields]
    return spark.read.schema(ARCHIVE_SCHEMA).option("timestampFormat", TS_FORMAT).json(path).select(*cols)


def read_body_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Saved API bodies, one JSON envelope per file (possibly over many lines), as page rows.

    Each file becomes one row with the whole text as ``body``, status 200, the file's
    modification time as ``fetched_at`` and an id derived from the file path, so the page
    checks and flatteners apply unchanged.
    """
    from pyspark.sql import functions as F

    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    nulls = {f.name: F.lit(None).cast(f.dataType) for f in ARCHIVE_SCHEMA.fields}
    cols = {**nulls,
            "response_id": F.abs(F.xxhash64("file")),
            "dataset": F.lit(dataset),
            "page_offset": F.lit(0).cast("long"),
            "fetched_at": F.col("fetched_at"),
            "http_status": F.lit(200),
            "body": F.col("body")}
    return files.select(*[cols[f.name].alias(f.name) for f in ARCHIVE_SCHEMA.fields])

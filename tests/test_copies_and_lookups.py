"""Which copy of a re-sent quote counts, lookups with empty values, and topic copies. Rows are made up for the tests."""

from pyspark.sql import functions as F

from spreadscan.operators import enrich
from spreadscan.plans import transport


def test_lookup_rows_without_a_value_do_not_matter(spark):
    rows = [("XNAS", "USA", "USD"), (" XNAS", "USA", None), ("XLON", "UK", "GBP"), ("XLON", "UK", "EUR"), ("INDX", None, None)]
    got = enrich.currency_lookup(spark.createDataFrame(rows, "mic string, country string, currency string"))
    assert {r.mic: r.currency for r in got.collect()} == {"XNAS": "USD", "XLON": None, "INDX": None}


def test_topic_copy_with_its_defaults(spark, data_dir):
    source = spark.read.parquet(f"{data_dir}/feed_messages.parquet").where("topic = 'quotes.XKRN'")
    want = source.dropDuplicates(["slot", "msg_offset"]).select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    got = transport.topic_write(spark, data_dir)
    assert want.count() == got.where("topic = 'replay.XKRN'").count() > 0
    assert want.exceptAll(got.select("key", "value")).isEmpty()

"""What a task holds must not grow with the feed. Quotes are made up for the tests."""

import pandas as pd
import pytest

from spreadscan.operators import quotes
from spreadscan.session import work_dir
from spreadscan.streaming import jobs
from tests.fixtures import feed, quote_json


def _feed(spark, n=40):
    rows = [("quotes.XNAS", 0, i, "2024-01-02 10:00:01", "AAA", quote_json("2024-01-02T10:00:00+0000", "AAA", "XNAS", 1.0 + i // 2))
            for i in range(n)]  # every quote is sent twice
    return feed(spark, rows)


@pytest.mark.parametrize("read", [quotes.quotes_from_feed, quotes.all_quotes_from_feed])
def test_longer_feeds_are_compared_in_more_partitions(spark, monkeypatch, read):
    monkeypatch.setattr(quotes, "PARTITION_RECORDS", 2, raising=False)
    found = read(_feed(spark))
    assert found.rdd.getNumPartitions() == 20
    assert sorted(r.msg_offset for r in found.collect()) == list(range(0, 40, 2))


def test_partitions_are_not_joined_into_larger_tasks(spark, monkeypatch):
    monkeypatch.setattr(quotes, "PARTITION_RECORDS", 2)
    n, usual = spark.sparkContext.defaultParallelism + 1, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 10 * n)
    try:
        assert quotes.all_quotes_from_feed(_feed(spark, 2 * n)).rdd.getNumPartitions() == n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_archive_deals_a_batch_by_its_size(spark, monkeypatch):
    dealt, by_message = [], getattr(quotes, "by_message", None)
    monkeypatch.setattr(quotes, "by_message", lambda records, n: dealt.append(n) or by_message(records, n), raising=False)
    store, out = work_dir(spark, "t-long"), work_dir(spark, "t-long-archive")
    _feed(spark).write.partitionBy("topic").parquet(store)
    jobs.archive_quotes(spark, store, ["XNAS"], f"{out}/lake", f"{out}/cp")
    assert dealt == [40]
    assert spark.read.parquet(f"{out}/lake").count() == 20

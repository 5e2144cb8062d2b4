"""Publishing jobs: values compared as parsed JSON, and records in time order per topic."""

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from spreadscan.plans import transport
from spreadscan.schemas import EOD_FIELDS, INTRADAY_FIELDS
from spreadscan.session import work_dir
from spreadscan.sources import topics


def _in_time_order(spark, store):
    recs = topics.read_topics(spark, store)
    ts = F.get_json_object(F.col("msg_value").cast("string"), "$.date")
    w = Window.partitionBy("topic").orderBy("msg_offset")
    t = recs.withColumn("t", F.try_to_timestamp(ts, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")))
    return t.withColumn("prev", F.lag("t").over(w)).where(F.col("t") < F.col("prev")).count() == 0


def test_exchange_feed_producer(spark, data_dir, duck):
    store = work_dir(spark, "t-feed")
    sent = transport.exchange_feed_producer(spark, data_dir, store=store)
    got = {(r.topic, r.key, r.ts): json.loads(r.value) for r in sent.collect()}
    rows = duck.execute("""
        SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY date, symbol, exchange ORDER BY loaded_at DESC) AS r
          FROM intraday_bars) WHERE r = 1 AND last IS NOT NULL
            AND try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL""").fetchall()
    cols = [d[0] for d in duck.description]
    assert len(got) == len(rows)
    for row in rows:
        rec = dict(zip(cols, row))
        match = [v for (t, k, _), v in got.items() if t == "quotes." + rec["exchange"] and k == rec["symbol"]
                 and v["date"] == rec["date"]]
        assert match == [{f: rec[f] for f in INTRADAY_FIELDS if rec[f] is not None}]
    assert _in_time_order(spark, store)


def test_publish_by_exchange(spark, data_dir):
    store = work_dir(spark, "t-pub")
    sent = transport.publish_by_exchange(spark, data_dir, store=store).collect()
    assert all(r.topic == "eod." + json.loads(r.value)["exchange"] for r in sent)
    assert all(set(json.loads(r.value)) >= {"open", "close", "symbol", "date"} for r in sent)
    keys = [(r.topic, r.key, json.loads(r.value)["date"]) for r in sent]
    assert len(keys) == len(set(keys))
    assert _in_time_order(spark, store)


def test_db_to_topic_transfer_sends_every_row(spark, data_dir):
    from spreadscan.sources.inputs import read_table

    bars = read_table(spark, data_dir, "eod_bars")
    back = transport.db_to_topic_transfer(spark, data_dir, store=work_dir(spark, "t-db"))
    assert back.count() == bars.count()
    sent = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in back.collect())
    src = sorted(json.dumps({f: r[f] for f in EOD_FIELDS if r[f] is not None}, sort_keys=True) for r in bars.collect())
    assert sent == src

"""Stored bars replayed through topics, the streaming comparison and the results table."""

import datetime as dt

from spreadscan.schemas import INTRADAY_TABLE_SCHEMA
from spreadscan.session import work_dir
from spreadscan.sources import tables, topics
from spreadscan.streaming import replay

LOADED = dt.datetime(2024, 3, 12)


def test_replay_twice_leaves_the_same_results(spark):
    fields = INTRADAY_TABLE_SCHEMA.fieldNames()

    def at(minute, exchange, last, loaded=LOADED, zone="+0000", hour=10, day=11):
        values = {"date": f"2024-03-{day}T{hour:02d}:{minute:02d}:00{zone}", "symbol": "S", "exchange": exchange,
                  "last": last, "loaded_at": loaded}
        return tuple(values.get(f) for f in fields)

    bars = spark.createDataFrame([
        at(1, "XA", 9.0), at(5, "XA", 10.0), at(5, "XA", 11.0, zone="+0100", hour=11),  # one instant: the higher price
        at(3, "XB", 7.0), at(3, "XB", 4.0, loaded=LOADED + dt.timedelta(1)),            # the later load
        at(9, "XB", None), at(9, "XB", -1.0, zone="+0100", hour=11), at(2, "XC", 5.0),  # no price; no currency
        *(at(0, mic, 1.0, day=12) for mic in ("XA", "XB", "XC")),                      # these close the windows before
    ], INTRADAY_TABLE_SCHEMA)
    currencies = spark.createDataFrame([("XA ", "a", "EUR"), ("XA", "b", None), ("XB", "b", "USD"), ("XC", "c", None)],
                                       "mic string, country string, currency string")
    rates = spark.createDataFrame([("EUR", 1.0), ("EUR", None), ("USD", 0.5)], "currency string, rate double")
    out = work_dir(spark, "t-replay")
    table, rejects = tables.TableTarget(path=f"{out}/table"), tables.TableTarget(path=f"{out}/rejects")
    for _ in range(2):
        replay.publish_bars(bars, f"{out}/quotes")
        replay.compare_feeds(spark, f"{out}/quotes", ["XA", "XB", "XC"], currencies, rates, f"{out}/compare", f"{out}/results")
        # A malformed message, made up for the test, is kept apart.
        topics.write_topics(spark.createDataFrame([(replay.PAIR_TOPIC, "S", "x,y")], "topic string, key string, value string"),
                            f"{out}/results")
        replay.store_pairs(spark, f"{out}/results", f"{out}/store", table, rejects)
        rows = replay.stored_pairs(spark, table).collect()
        assert [tuple(r)[1:] for r in rows] == [("S", "XA", "XB", 11.0, 2.0, 450.0)]
    assert {r.value for r in tables.read(spark, rejects).collect()} == {"x,y"}

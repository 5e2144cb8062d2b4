"""Small made-up inputs built in the tests (none of it is real market data)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from spreadscan.schemas import TOPIC_RECORD_SCHEMA

UTC = dt.timezone.utc


def quote_json(ts: str, symbol: str, exchange: str, last):
    rec = {"date": ts, "symbol": symbol, "exchange": exchange, "open": last, "high": last, "low": last,
           "last": last, "volume": 10.0}
    return json.dumps(rec)


def feed(spark, rows):
    """rows: (topic, slot, offset, broker time 'YYYY-mm-dd HH:MM:SS', key, value text)."""
    data = [(k.encode() if k is not None else None, v.encode() if v is not None else None, t, s, o,
             dt.datetime.fromisoformat(ts).replace(tzinfo=UTC))
            for t, s, o, ts, k, v in rows]
    return spark.createDataFrame(data, TOPIC_RECORD_SCHEMA)


def lookups(spark):
    cur = spark.createDataFrame(
        [("XNAS", "USA", "USD"), (" XLON", "UK", "GBP"), ("INDX", None, None), ("XLON", "UK", "GBP")],
        "mic string, country string, currency string")
    rates = spark.createDataFrame([("USD", "80"), ("GBP", "100")], "currency string, rate string").select(
        "currency", F.col("rate").cast("decimal(18,6)").alias("rate"))
    return cur, rates


def hand_case(spark):
    """The hand-computed day of symbol AAA: A = XNAS, B = XLON, 15-minute windows."""
    q = [
        (1, "10:01", "XNAS", 100), (2, "10:02", "INDX", 50), (3, "10:05", "XLON", 80), (4, "10:14", "XNAS", 101),
        (5, "10:15", "XNAS", 100), (6, "10:20", "XLON", 80), (7, "10:31", "XNAS", 99), (8, "10:44", "XLON", 80),
        (9, "10:45", "XNAS", 100), (10, "10:50", "XLON", None),
    ]
    rows = [(f"quotes.{ex}", 0, seq, f"2024-01-02 {hm}:01", "AAA",
             quote_json(f"2024-01-02T{hm}:00+0000", "AAA", ex, price)) for seq, hm, ex, price in q]
    return feed(spark, rows)

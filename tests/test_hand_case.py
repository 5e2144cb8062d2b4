import datetime as dt

from pyspark.sql import functions as F

from spreadscan.operators import align, enrich, feed, spreads
from spreadscan.operators.quotes import quotes_from_feed
from tests.fixtures import feed as make_feed
from tests.fixtures import hand_case, lookups, quote_json


def _spreads(spark, records, a="XNAS", b="XLON"):
    cur, rates = lookups(spark)
    conv, rejected = enrich.convert(quotes_from_feed(records), enrich.currency_lookup(cur), enrich.rate_lookup(rates))
    return spreads.spreads(align.match_pair(conv, a, b), a, b), rejected


def test_hand_computed_windows(spark):
    spr, rejected = _spreads(spark, hand_case(spark))
    got = sorted(tuple(r) for r in spreads.spread_report(spreads.opportunities(spr)).collect())
    assert got == [
        (dt.datetime(2024, 1, 2, 10, 0), "AAA", 8080.0, 8000.0, 80.0, 1.0, "XLON"),
        (dt.datetime(2024, 1, 2, 10, 30), "AAA", 7920.0, 8000.0, -80.0, -1.0, "XNAS"),
    ]
    # The INDX quote has no currency and is rejected; the 10:15 window has equal prices.
    assert [r.reason for r in rejected.collect()] == ["no_currency"]
    all_windows = spreads.spread_report(spr).where(F.col("spread") == 0).collect()
    assert [r.window_start for r in all_windows] == [dt.datetime(2024, 1, 2, 10, 15)]


def test_swapping_exchanges_negates_spread(spark):
    ab, _ = _spreads(spark, hand_case(spark), "XNAS", "XLON")
    ba, _ = _spreads(spark, hand_case(spark), "XLON", "XNAS")
    left = {(r.window_start, r.spread) for r in spreads.spread_report(ab).collect()}
    right = {(r.window_start, -r.spread) for r in spreads.spread_report(ba).collect()}
    assert left == right


def test_repeated_rows_and_resends_change_nothing(spark):
    base = hand_case(spark)
    again = base.unionByName(base).unionByName(
        base.withColumn("msg_offset", F.col("msg_offset") + 1000).withColumn("slot", F.lit(3)))
    a = sorted(tuple(r) for r in spreads.spread_report(_spreads(spark, base)[0]).collect())
    b = sorted(tuple(r) for r in spreads.spread_report(_spreads(spark, again)[0]).collect())
    assert a == b


def test_period_figures_of_the_day(spark):
    cur, rates = lookups(spark)
    conv, _ = enrich.convert(quotes_from_feed(hand_case(spark)), enrich.currency_lookup(cur), enrich.rate_lookup(rates))
    figs = {r.exchange: r for r in conv.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("n"), F.min("price_base").alias("mn"), F.max("price_base").alias("mx"),
        F.avg("price_base").alias("me")).collect()}
    assert (figs["XNAS"].n, float(figs["XNAS"].mn), float(figs["XNAS"].mx), float(figs["XNAS"].me)) == (5, 7920, 8080, 8000)
    assert (figs["XLON"].n, float(figs["XLON"].mn), float(figs["XLON"].mx)) == (3, 8000, 8000)


def test_boundary_quotes_do_not_pair(spark):
    rows = [
        ("quotes.XNAS", 0, 1, "2024-01-02 10:14:59", "B", quote_json("2024-01-02T10:14:59+0000", "B", "XNAS", 1.0)),
        ("quotes.XLON", 0, 2, "2024-01-02 10:15:00", "B", quote_json("2024-01-02T10:15:00+0000", "B", "XLON", 1.0)),
    ]
    spr, _ = _spreads(spark, make_feed(spark, rows))
    assert spr.count() == 0


def test_rejected_reasons(spark):
    cur, rates = lookups(spark)
    rows = [
        # made up for the test: one cut-off message, one bad time, one zero price, one unknown MIC
        ("quotes.XNAS", 0, 1, "2024-01-02 10:00:00", "C", '{"date":"2024-01-02T10:00:00+0000","sym'),
        ("quotes.XNAS", 0, 2, "2024-01-02 10:00:00", "C", quote_json("2024-01-02 10:00", "C", "XNAS", 1.0)),
        ("quotes.XNAS", 0, 3, "2024-01-02 10:00:00", "C", quote_json("2024-01-02T10:00:00+0000", "C", "XNAS", 0)),
        ("quotes.XXXX", 0, 4, "2024-01-02 10:00:00", "C", quote_json("2024-01-02T10:00:00+0000", "C", "XXXX", 1.0)),
        ("quotes.XNAS", 0, 5, "2024-01-02 10:00:00", "C", quote_json("2024-01-02T10:00:01+0000", "C", "XNAS", 1.0)),
    ]
    got = sorted((r.topic, r.reason, r.n) for r in feed.reject_counts(feed.quote_rejects(
        make_feed(spark, rows), enrich.currency_lookup(cur), enrich.rate_lookup(rates))).collect())
    assert got == [("quotes.XNAS", "bad_time", 1), ("quotes.XNAS", "no_price", 1), ("quotes.XNAS", "not_json", 1),
                   ("quotes.XXXX", "no_currency", 1)]


def test_conflicting_rates_convert_nothing(spark):
    cur, _ = lookups(spark)
    rates = spark.createDataFrame([("USD", 80.0), ("USD", 81.0), ("GBP", 100.0)], "currency string, rate double")
    conv, rejected = enrich.convert(quotes_from_feed(hand_case(spark)), enrich.currency_lookup(cur),
                                    enrich.rate_lookup(rates))
    assert {r.exchange for r in conv.collect()} == {"XLON"}
    assert {r.reason for r in rejected.where(F.col("exchange") == "XNAS").collect()} == {"no_rate"}


def test_small_differences_stay_exact(spark):
    from pyspark.sql import functions as F

    from spreadscan.operators.spreads import difference, pct

    row = spark.range(1).select(F.lit("1.000000000001").cast("decimal(38,12)").alias("a"),
                                F.lit("1.000000000000").cast("decimal(38,12)").alias("b"))
    d = row.select(difference(F.col("a"), F.col("b")).alias("d"), "b").select("d", pct(F.col("d"), F.col("b")).alias("p"))
    assert str(d.first()["d"]) == "1E-12" and abs(d.first()["p"] - 1e-10) < 1e-20


def test_reconciliation_takes_the_latest_bar_even_without_a_close(spark):
    from spreadscan.operators.intraday import close_reconciliation
    from spreadscan.schemas import EOD_TABLE_SCHEMA, INTRADAY_TABLE_SCHEMA

    def rows(schema, *values):
        return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)

    key = {"symbol": "AAA", "exchange": "XNAS"}
    intraday = rows(INTRADAY_TABLE_SCHEMA, {**key, "date": "2024-03-06T14:00:00+0000", "close": 5.0})
    eod = rows(EOD_TABLE_SCHEMA, {**key, "date": "2024-03-04T00:00:00+0000", "close": 5.0},
               {**key, "date": "2024-03-05T00:00:00+0000", "close": None})
    row = close_reconciliation(intraday, eod).first()
    assert (row.eod_close, row.match) == (None, False)


def test_a_currency_stays_when_only_the_country_text_differs(spark):
    from spreadscan.operators.enrich import currency_lookup

    rows = spark.createDataFrame([("XLON", "UK", "GBP"), ("XLON", "GB", "GBP")], "mic string, country string, currency string")
    assert [tuple(r) for r in currency_lookup(rows).collect()] == [("XLON", None, "GBP")]

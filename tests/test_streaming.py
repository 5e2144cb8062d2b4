import datetime as dt

import pytest
from pyspark.sql import functions as F

from spreadscan.operators import enrich, spreads
from spreadscan.operators.quotes import all_quotes_from_feed, quotes_from_feed
from spreadscan.session import work_dir
from spreadscan.streaming import jobs
from tests.fixtures import feed, hand_case, lookups, quote_json

END = "2100-01-01T00:00:00+0000"


def _store(spark, records, exchanges, end=True):
    """Write made-up records as a topic store; an end-of-feed quote per topic closes all windows."""
    store = work_dir(spark, "t-store")
    records.write.partitionBy("topic").parquet(store)
    if end:
        add_end(spark, store, exchanges)
    return store


def add_end(spark, store, exchanges):
    rows = [(f"quotes.{m}", 0, 10**9, "2100-01-01 00:00:00", "ZZZ", quote_json(END, "ZZZ", m, 1.0)) for m in exchanges]
    feed(spark, rows).write.mode("append").partitionBy("topic").parquet(store)


def _late_hand_case(spark):
    # made up for the test: the hand-computed day plus one quote that reaches the broker late
    late = [("quotes.XNAS", 0, 11, "2024-01-02 11:20:00", "AAA", quote_json("2024-01-02T10:32:00+0000", "AAA", "XNAS", 500.0))]
    return hand_case(spark).unionByName(feed(spark, late))


def test_archive_restart_has_no_duplicates_or_losses(spark):
    records = _late_hand_case(spark)
    store = _store(spark, records.where("msg_offset <= 5"), ["XNAS", "XLON", "INDX"], end=False)
    out = work_dir(spark, "t-archive")
    ex = ["XNAS", "XLON", "INDX"]
    jobs.archive_quotes(spark, store, ex, f"{out}/lake", f"{out}/cp")
    records.where("msg_offset > 5").write.mode("append").partitionBy("topic").parquet(store)
    # a re-sent copy of an earlier message with a new offset arrives later
    records.where("msg_offset = 1").withColumn("msg_offset", F.lit(99)).write.mode("append").partitionBy("topic").parquet(store)
    jobs.archive_quotes(spark, store, ex, f"{out}/lake", f"{out}/cp")
    jobs.archive_quotes(spark, store, ex, f"{out}/lake", f"{out}/cp")
    lake = spark.read.parquet(f"{out}/lake")
    assert sorted(r.msg_offset for r in lake.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11]


def test_late_quotes_are_reported_however_the_feed_is_cut(spark):
    ex, records = ["XNAS", "XLON", "INDX"], _late_hand_case(spark)
    store = _store(spark, records.where("msg_offset <= 10"), ex, end=False)
    out = work_dir(spark, "t-late")
    jobs.archive_quotes(spark, store, ex, f"{out}/lake", f"{out}/cp")
    records.where("msg_offset > 10").write.mode("append").partitionBy("topic").parquet(store)
    jobs.archive_quotes(spark, store, ex, f"{out}/lake", f"{out}/cp")
    rows = [tuple(r) for r in jobs.late_quotes(spark.read.parquet(f"{out}/lake")).collect()]
    assert rows == [("quotes.XNAS", dt.date(2024, 1, 2), 1, 48)]


def test_a_quote_dated_ahead_closes_no_window(spark):
    # made up for the test: one quote dated 2099 in the first micro-batch
    ahead = feed(spark, [("quotes.XNAS", 0, 0, "2024-01-02 10:00:30", "AAA",
                          quote_json("2099-01-01T00:00:00+0000", "AAA", "XNAS", 7.0))])
    records, ex = hand_case(spark).unionByName(ahead), ["XNAS", "XLON"]
    cur, rates = lookups(spark)
    cur, rates = enrich.currency_lookup(cur), enrich.rate_lookup(rates)
    store, out = _store(spark, records.where("msg_offset <= 3"), ex, end=False), work_dir(spark, "t-ahead")
    for step in (0, 1):
        s = jobs.arbitrage_stream(spark, store, cur, rates, "XNAS", "XLON")
        jobs.write_files(s, f"{out}/data", f"{out}/cp")
        if not step:
            records.where("msg_offset > 3").write.mode("append").partitionBy("topic").parquet(store)
            add_end(spark, store, ex)
    assert spark.read.parquet(f"{out}/data").where("symbol = 'AAA'").count() == 2


def test_arbitrage_sink_restart_equals_one_run(spark):
    from spreadscan.sources import tables

    # Quotes of another symbol at 11:00 on both feeds move the watermark past the 10:00
    # window, so the first half of the run already emits a result before the restart.
    ahead = feed(spark, [("quotes.XLON", 1, 5, "2024-01-02 11:00:01", "BBB",
                          quote_json("2024-01-02T11:00:00+0000", "BBB", "XLON", 5.0)),
                         ("quotes.XNAS", 1, 5, "2024-01-02 11:00:01", "BBB",
                          quote_json("2024-01-02T11:00:00+0000", "BBB", "XNAS", 5.0))])
    records = _late_hand_case(spark).unionByName(ahead)
    cur, rates = lookups(spark)
    cur, rates = enrich.currency_lookup(cur), enrich.rate_lookup(rates)
    ex = ["XNAS", "XLON"]

    def run(store, out):
        s = jobs.arbitrage_stream(spark, store, cur, rates, "XNAS", "XLON")
        target = tables.TableTarget(path=f"{out}/table")
        jobs.arbitrage_to_sinks(s.where("symbol <> 'ZZZ'"), f"{out}/cp", "XNAS", "XLON",
                                result_path=f"{out}/files", table=target)
        return sorted((r.date, r.ticker, r.price_diff_vals) for r in tables.read(spark, target).collect())

    once = run(_store(spark, records, ex), work_dir(spark, "t-once"))
    store = _store(spark, records.where("msg_offset <= 6"), ex, end=False)
    out = work_dir(spark, "t-twice")
    assert len(run(store, out)) == 1
    records.where("msg_offset > 6").write.mode("append").partitionBy("topic").parquet(store)
    add_end(spark, store, ex)
    assert run(store, out) == once
    assert len(once) == 3
    files = spark.read.parquet(f"{out}/files").where("symbol <> 'ZZZ'")
    assert files.count() == 3


def test_archive_keeps_lowest_copy_when_it_arrives_later(spark):
    # made up for the test: one quote first seen on slot 1, re-sent later on slot 0
    msg = quote_json("2024-01-02T10:01:00+0000", "AAA", "XNAS", 100.0)
    first = feed(spark, [("quotes.XNAS", 1, 7, "2024-01-02 10:01:01", "AAA", msg)])
    later = feed(spark, [("quotes.XNAS", 0, 9, "2024-01-02 10:09:00", None, msg),
                         ("quotes.XNAS", 1, 7, "2024-01-02 10:01:01", "AAA", msg)])
    store = _store(spark, first, ["XNAS"], end=False)
    out = work_dir(spark, "t-archive-lower")
    jobs.archive_quotes(spark, store, ["XNAS"], f"{out}/lake", f"{out}/cp")
    later.write.mode("append").partitionBy("topic").parquet(store)
    jobs.archive_quotes(spark, store, ["XNAS"], f"{out}/lake", f"{out}/cp")
    rows = spark.read.parquet(f"{out}/lake").collect()
    assert [(r.slot, r.msg_offset) for r in rows] == [(0, 9)]


def test_first_load_of_the_quote_lake_caches_nothing(spark, monkeypatch):
    # made up for the test: a repeated record, one without text, one cut off and one without a volume
    msg, bare = quote_json("2024-01-02T10:01:00+0000", "AAA", "XNAS", 100.0), '{"date":"2024-01-03T10:01:00+0000","symbol":"AAA","exchange":"XNAS","last":5}'
    rows = [(i, "AAA", msg) for i in (2, 1, 1)] + [(3, None, None), (4, "AAA", msg[:20]), (5, None, bare)]
    batch = all_quotes_from_feed(feed(spark, [("quotes.XNAS", 0, i, "2024-01-02 10:01:01", k, v) for i, k, v in rows]))
    batch, cached = batch.withColumn("trade_date", F.to_date("ts")), []
    persist = type(batch).persist
    monkeypatch.setattr(type(batch), "persist", lambda df: cached.append(df) or persist(df))
    lake, later = work_dir(spark, "t-first-load"), work_dir(spark, "t-empty-first-load")
    jobs.archive_batch(batch, lake)
    assert not cached
    jobs.archive_batch(batch, lake)
    assert cached
    jobs.archive_batch(batch.limit(0), later)
    jobs.archive_batch(batch, later)
    for path in (lake, later):
        assert sorted((r.msg_offset, r.price, r.volume) for r in spark.read.parquet(path).collect()) == [(1, 100.0, 10.0), (5, 5.0, None)]


def test_a_later_batch_searches_the_quote_lake_once(spark, monkeypatch):
    # made up for the test: stored quotes come again with the same, a lower and no record number, beside a new one
    def quotes(*rows):
        sent = feed(spark, [("quotes.XNAS", slot, i, "2024-01-02 10:09:00", None, quote_json("2024-01-02T10:01:00+0000", "AAA", "XNAS", price))
                            for slot, i, price in rows])
        return all_quotes_from_feed(sent).withColumn("trade_date", F.to_date("ts"))

    lake, compared = work_dir(spark, "t-compared"), []
    stored = lambda: sorted((r.price, r.slot, r.msg_offset) for r in spark.read.parquet(lake).collect())
    jobs.archive_batch(quotes((1, 1, 1.0), (1, 2, 2.0), (None, 3, 3.0)), lake)
    batch = quotes((1, 1, 1.0), (1, 5, 2.0), (None, 3, 3.0), (1, 4, 4.0), (1, 4, 4.0))
    join = type(batch).join

    def noted(df, other, on=None, how=None):
        if isinstance(on, list) and on == ["topic", "msg_value"]:
            compared.append(bool(other.inputFiles()))
        return join(df, other, on, how)

    monkeypatch.setattr(type(batch), "join", noted)
    jobs.archive_batch(batch, lake)
    assert compared == [True, False]  # the second comparison reads no stored files
    assert stored() == [(1.0, 1, 1), (2.0, 1, 2), (3.0, None, None), (4.0, 1, 4)]
    jobs.archive_batch(quotes((0, 9, 2.0), (1, 6, 5.0)), lake)
    assert stored() == [(1.0, 1, 1), (2.0, 0, 9), (3.0, None, None), (4.0, 1, 4), (5.0, 1, 6)]


@pytest.mark.parametrize("job", ["arbitrage", "multi_pair", "alerts"])
def test_quotes_released_from_state_are_not_broadcast(spark, capsys, job):
    """The last batch reads no new files, yet it compares the quotes of every window that closes."""
    ex = ["XNAS", "XLON"]
    store, out = _store(spark, hand_case(spark), ex), work_dir(spark, "t-broadcast")
    cur, rates = lookups(spark)
    cur, rates = enrich.currency_lookup(cur), enrich.rate_lookup(rates)
    s = {"arbitrage": lambda: jobs.arbitrage_stream(spark, store, cur, rates, *ex),
         "multi_pair": lambda: jobs.multi_pair_stream(spark, store, ex, cur, rates),
         "alerts": lambda: jobs.spread_alert_stream(spark, store, cur, rates, *ex)}[job]()
    jobs.write_files(s, f"{out}/data", f"{out}/cp").explain()
    plan = capsys.readouterr().out
    assert "Inner, BuildRight" in plan and "BuildLeft" not in plan

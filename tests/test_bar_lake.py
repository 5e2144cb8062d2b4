"""Change feed, compaction and period figures of the bar lake, against SQL and with interrupted runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spreadscan.plans import bar_lake, bar_lake_sql
from spreadscan.schemas import EOD_FIELDS, EOD_TABLE_SCHEMA, INTRADAY_TABLE_SCHEMA
from spreadscan.session import work_dir
from spreadscan.sources import lake, tables, topics
from tests.compare import assert_matches_sql

UTC = dt.timezone.utc
CASES = [(bar_lake.lake_change_feed, bar_lake_sql.LAKE_CHANGE_FEED_SQL), (bar_lake.lake_compaction, bar_lake_sql.LAKE_COMPACTION_SQL),
         (bar_lake.period_figures_update, bar_lake_sql.PERIOD_FIGURES_SQL)]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, odd_dir, odd_duck, job, query):
    assert_matches_sql(job(spark, data_dir), duck, query)
    assert_matches_sql(job(spark, odd_dir), odd_duck, query)


def load_time(day):
    return dt.datetime(2024, 3, day, 22, tzinfo=UTC)


def eod(spark, *rows):
    """Bars made up for the test: (symbol, day, close, day of the load)."""
    filled = [{**dict.fromkeys(EOD_FIELDS, 1.0), "adj_open": None, "symbol": s, "exchange": "XAAA", "close": close,
               "date": f"2024-03-{day:02}T00:00:00+0000", "loaded_at": load_time(loaded)} for s, day, close, loaded in rows]
    return spark.createDataFrame(filled, EOD_TABLE_SCHEMA)


def sent(spark, root):
    back = bar_lake.read_changes(topics.read_topics(spark, f"{root}/topics").orderBy("msg_offset"))
    return [(r.symbol, r.close, r.loaded_at.astimezone(UTC).day, r.change) for r in back.collect()]


def test_change_feed_sends_each_change_once(spark, monkeypatch):
    root = work_dir(spark, "t-feed")
    run = lambda: bar_lake.send_changes(spark, f"{root}/lake", f"{root}/topics", f"{root}/log")
    store = lambda *rows: lake.write(lake.prepare(eod(spark, *rows))[0], f"{root}/lake")
    store(("B", 5, 2.0, 6), ("A", 5, 1.0, 6), ("A", 4, 1.0, 6))
    assert run() and not run()
    first = [("A", 1.0, 6, "new")] * 2 + [("B", 2.0, 6, "new")]
    assert sorted(sent(spark, root)) == first and sent(spark, root)[0][0] == "A"  # the older date goes first
    store(("A", 5, 1.0, 7), ("B", 5, 3.0, 7), ("C", 7, 9.0, 7))
    # The run ends after its messages were written, but before that was noted.
    with monkeypatch.context() as m:
        m.setattr(bar_lake.progress, "close", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            run()
    store(("B", 5, 2.0, 8))
    assert run() and run() and not run()
    assert sorted(sent(spark, root)[3:]) == [("B", 2.0, 8, "corrected"), ("B", 3.0, 7, "corrected"), ("C", 9.0, 7, "new")]
    bar_lake.compact(spark, f"{root}/lake", EOD_TABLE_SCHEMA, load_time(9))
    assert not run()  # compaction changes files, not bars


def test_compaction_keeps_states_and_files_few(spark, data_dir):
    bars = spark.read.parquet(f"{data_dir}/intraday_bars.parquet")
    path, keep_from = work_dir(spark, "t-compact"), load_time(16)
    for load in bar_lake.daily_loads(bars):
        lake.write(lake.prepare(load)[0], path)
    read = lambda: lake.scan(spark, path, INTRADAY_TABLE_SCHEMA).select(*INTRADAY_TABLE_SCHEMA.fieldNames())
    state = lambda rows, day: {tuple(r) for r in lake.newest(rows.where(F.col("loaded_at") <= F.lit(load_time(day)))).collect()}
    days, files = (16, 23, 30), lambda: len(set(read().inputFiles()))
    before, many, rows = [state(read(), d) for d in days], files(), read().count()
    bar_lake.compact(spark, path, INTRADAY_TABLE_SCHEMA, keep_from)
    assert [state(read(), d) for d in days] == before and files() < many and read().count() < rows
    once = sorted(map(str, read().collect()))
    bar_lake.compact(spark, path, INTRADAY_TABLE_SCHEMA, keep_from)
    assert sorted(map(str, read().collect())) == once


def test_interrupted_replacement_is_finished(spark, monkeypatch):
    target = tables.TableTarget(path=work_dir(spark, "t-replace"), partition_by=["p"])
    frame = lambda *rows: spark.createDataFrame(rows, "k string, p int, v int")
    tables.merge(frame(("a", 1, 1), ("b", 1, 1), ("c", 2, 1)), target, ["k"], [])
    with monkeypatch.context() as m:  # the job ends while the partition is being replaced
        m.setattr(tables, "_overwrite", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            tables.merge(frame(("a", 1, 2)), target, ["k"], [])
    got = tables.merge(frame(("c", 2, 0)), target, ["k"], [])
    assert sorted(map(tuple, got.select("k", "v").collect())) == [("a", 2), ("b", 1), ("c", 0)]


def test_incoming_row_wins_without_an_order(spark):
    for partition_by in ([], ["p"]):
        target = tables.TableTarget(path=work_dir(spark, "t-wins"), partition_by=partition_by)
        for value in (5.0, 3.0, 3.0, None):
            got = tables.merge(spark.createDataFrame([("a", 1, value)], "k string, p int, v double"), target, ["k"], [])
            assert [r.v for r in got.collect()] == [value]


def test_late_correction_updates_its_periods_only(spark, data_dir):
    root = work_dir(spark, "t-figures")
    target = lambda name, *parts: tables.TableTarget(path=f"{root}/{name}", partition_by=list(parts))
    places = f"{root}/lake", target("days", "trade_date"), target("figures", "period", "period_start"), target("rejects")
    rows = [("A", d, 10.0 * d, 100.0 * d, 5) for d in (1, 4, 5)] + [("A", 4, 99.0, 7.0, 9)]  # symbol, day, last, volume, load; made up

    def bars(*chosen):
        return spark.createDataFrame([(f"2024-03-{d:02}T15:00:00+0000", s, "XAAA", 1.0, last, last, 1.0, last, volume, load_time(load))
                                      for s, d, last, volume, load in chosen], INTRADAY_TABLE_SCHEMA)

    bar_lake.update_figures(bars(*rows[:3]), *places)
    before = {f for f in tables.read(spark, places[1]).inputFiles()}
    got = bar_lake.update_figures(bars(rows[3]), *places).collect()
    assert len(before - set(tables.read(spark, places[1]).inputFiles())) == 1  # one stored day was written anew
    figures = {(r.period, str(r.period_start)): (r.n_days, r.max_price, r.avg_price, r.total_volume) for r in got}
    assert figures == {("day", "2024-03-01"): (1, 10, 10, 100), ("day", "2024-03-04"): (1, 99, 99, 7), ("day", "2024-03-05"): (1, 50, 50, 500),
                       ("week", "2024-02-26"): (1, 10, 10, 100), ("week", "2024-03-04"): (2, 99, 74.5, 507), ("month", "2024-03-01"): (3, 99, 53, 607)}
    again = bar_lake.update_figures(bars(*rows, ("A", 4, 1.0, 1.0, 2)), *places)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))

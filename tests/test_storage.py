import datetime as dt
import os

from pyspark.sql import functions as F

from spreadscan.operators.eod import BAR_KEY, VERSION_ORDER
from spreadscan.plans import transport
from spreadscan.schemas import EOD_TABLE_SCHEMA
from spreadscan.session import work_dir
from spreadscan.sources import archive, lake, tables, topics
from spreadscan.sources.inputs import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_keyed_merge_is_rerun_safe(spark, small_dir):
    bars = read_table(spark, small_dir, "eod_bars").where("date is not null and symbol is not null")
    target = tables.TableTarget(path=work_dir(spark, "t-merge"))
    first = _rows(tables.merge(bars, target, BAR_KEY, VERSION_ORDER))
    again = _rows(tables.merge(bars, target, BAR_KEY, VERSION_ORDER))
    assert first == again
    assert len(first) == bars.select(*BAR_KEY).distinct().count()


def test_merge_in_load_order_keeps_the_newest(spark, small_dir):
    bars = read_table(spark, small_dir, "eod_bars").where("date is not null and symbol is not null")
    target = tables.TableTarget(path=work_dir(spark, "t-merge2"), partition_by=["exchange"])
    days = [r[0] for r in bars.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    for d in days:
        tables.merge(bars.where(F.to_date("loaded_at") == d), target, BAR_KEY, VERSION_ORDER)
    once = tables.merge(bars, tables.TableTarget(path=work_dir(spark, "t-merge3")), BAR_KEY, VERSION_ORDER)
    stored = tables.read(spark, target, schema=bars.schema).select(*bars.columns)
    assert _rows(stored) == _rows(once)


def test_append_twice_doubles(spark, small_dir):
    bars = read_table(spark, small_dir, "eod_bars")
    target = tables.TableTarget(path=work_dir(spark, "t-append"))
    assert tables.append(bars, target) == bars.count()
    tables.append(bars, target)
    assert tables.read(spark, target).count() == 2 * bars.count()


def test_lake_scan_prunes_partitions(spark, small_dir):
    rows, rejected = lake.prepare(read_table(spark, small_dir, "eod_bars"))
    path = work_dir(spark, "t-lake")
    lake.write(rows, path)
    scan = lake.scan(spark, path, EOD_TABLE_SCHEMA, ["XKRN"], "2024-03-04", "2024-03-08")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "XKRN" in plan
    assert scan.count() == rows.where("exchange = 'XKRN' and trade_date between '2024-03-04' and '2024-03-08'").count()


def test_archive_keeps_bodies_exactly(spark, small_dir):
    pages = read_table(spark, small_dir, "api_responses")
    path = work_dir(spark, "t-archive")
    archive.write_archive(pages, path)
    back = archive.read_archive(spark, path).select("response_id", "fetched_at", "body")
    src = pages.where("body is not null").select("response_id", "fetched_at", "body")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_topic_store_round_trip_and_order(spark):
    store = work_dir(spark, "t-topics")
    recs = spark.createDataFrame(
        [("t.A", "k1", "v1", dt.datetime(2024, 1, 2, 10, 0, 2)), ("t.A", None, "v2", dt.datetime(2024, 1, 2, 10, 0, 1)),
         ("t.B", "k1", "v3", dt.datetime(2024, 1, 2, 10, 0, 3))], "topic string, key string, value string, ts timestamp")
    topics.write_topics(recs, store, order_col="ts")
    back = topics.read_topics(spark, store, ["t.A"]).orderBy("msg_offset").collect()
    assert [bytes(r.msg_value) for r in back] == [b"v2", b"v1"]
    assert back[0].msg_key is None


def test_row_count_in_one_pass(spark, small_dir):
    counts = transport.row_count(spark, small_dir)
    assert counts.agg(F.sum("n_rows")).first()[0] == read_table(spark, small_dir, "feed_messages").count()


def test_market_data_loader_stores_rejects_and_flags(spark, odd_dir):
    from spreadscan.plans import loaders

    root = work_dir(spark, "t-loader")
    out = loaders.load_market_data(read_table(spark, odd_dir, "api_responses"), root)
    rejects = spark.read.parquet(f"{root}/rejects")
    assert rejects.count() == out["rejects"].count() > 0
    assert {r.reason for r in rejects.collect()} >= {"invalid_json", "no_response"}
    flagged = spark.read.parquet(f"{root}/flagged_pages").collect()
    assert all(r.dataset for r in flagged)
    first = _rows(out["eod"])
    again = loaders.load_market_data(read_table(spark, odd_dir, "api_responses"), root)
    assert _rows(again["eod"]) == first
    assert again["rejects"].count() == rejects.count() and again["flagged"].count() == len(flagged)  # stored once
    assert len(os.listdir(f"{root}/raw")) == 2  # each load archives, and reads, its own pages


def test_bar_table_scan_pushes_its_filters(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        scan = transport.jdbc_scan(spark, small_dir)
        plan = scan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(date,2024-03-11)" in plan and "LessThan(date,2024-03-16)" in plan
    assert "In(exchange" in plan


def test_date_prefix_range_equals_prefix_comparison(spark):
    # made up for the test: dates of several shapes, including short and malformed text
    dates = ["2024-03-10T23:59:59+0000", "2024-03-11", "2024-03-11T00:00:00+0000", "2024-03-15T23:00:00+0000",
             "2024-03-15", "2024-03-15X", "2024-03-16T00:00:00+0000", "2024-03-1", "2024-03-2", "", None, "zz"]
    df = spark.createDataFrame([(d,) for d in dates], "date string")
    fast = {r.date for r in df.where(transport.date_prefix_between("date", "2024-03-11", "2024-03-15")).collect()}
    slow = {r.date for r in df.where(F.substring("date", 1, 10).between("2024-03-11", "2024-03-15")).collect()}
    assert fast == slow


def test_topic_write_copies_every_record(spark, data_dir):
    src = read_table(spark, data_dir, "feed_messages").where("topic = 'pm.XLAV'").dropDuplicates(
        ["topic", "slot", "msg_offset"])
    back = transport.topic_write(spark, data_dir, source="pm.XLAV", target="replay.XLAV",
                                 store=work_dir(spark, "t-replay"))
    assert back.where("topic <> 'replay.XLAV'").count() == 0
    got = back.select(F.col("key").alias("k"), F.col("value").alias("v"))
    want = src.select(F.col("msg_key").alias("k"), F.col("msg_value").alias("v"))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_period_jobs_rerun_gives_the_same_table(spark, data_dir):
    from spreadscan.plans import bar_reports

    for job, name in ((bar_reports.period_spread, "t-period"), (bar_reports.arbitrage_batch, "t-batch")):
        target = tables.TableTarget(path=work_dir(spark, name))
        first = _rows(job(spark, data_dir, target=target))
        again = _rows(job(spark, data_dir, target=target))
        assert first == again and len(first) > 0


def test_saved_body_files_read_whole(spark):
    import os

    from spreadscan.plans.api_pages import flatten_exchanges

    path = work_dir(spark, "t-bodies").replace("file:", "")
    os.makedirs(path)
    # made up for the test: one pretty-printed envelope and one body that is not JSON
    pretty = ('{\n  "pagination": {"limit": 1000, "offset": 0, "count": 2, "total": 2},\n  "data": [\n'
              '    {"name": "Börse Zürich", "mic": "XZUR", "currency": {"code": "CHF"}},\n'
              '    {"name": "Karnwell", "mic": "XKRN", "timezone": null}\n  ]\n}\n')
    with open(os.path.join(path, "a.json"), "w", encoding="utf-8") as f:
        f.write(pretty)
    with open(os.path.join(path, "b.json"), "w", encoding="utf-8") as f:
        f.write('{"mic": "XA"},{"mic": "XB"}')
    pages = archive.read_body_files(spark, path, "exchanges")
    assert sorted(len(r.body) for r in pages.collect()) == sorted([len(pretty), len('{"mic": "XA"},{"mic": "XB"}')])
    rows, rejects = flatten_exchanges(pages)
    assert sorted((r.mic, r.currency_code) for r in rows.collect()) == [("XKRN", None), ("XZUR", "CHF")]
    assert [r.reason for r in rejects.collect()] == ["invalid_json"]


def test_two_sends_keep_their_records_apart(spark):
    from spreadscan.operators.feed import distinct_records
    from spreadscan.sources.topics import read_topics, write_topics

    store = work_dir(spark, "t-sends")
    rows = spark.createDataFrame([("t", "k", str(i)) for i in range(50)], "topic string, key string, value string")
    write_topics(rows, store)
    write_topics(rows, store)
    assert distinct_records(read_topics(spark, store, ["t"])).count() == 100


def test_merge_keeps_rows_of_null_partitions(spark):
    schema = "k string, p string, v int"
    target = tables.TableTarget(path=work_dir(spark, "t-null-part"), partition_by=["p"])
    tables.merge(spark.createDataFrame([("a", None, 1), ("b", "x", 1)], schema), target, ["k"], ["v"])
    got = tables.merge(spark.createDataFrame([("c", None, 2), ("d", "", 3)], schema), target, ["k"], ["v"])
    assert sorted(r.k for r in got.collect()) == ["a", "b", "c", "d"]

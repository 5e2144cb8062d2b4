"""The five stages end to end, offline: API pages -> lake -> exchange topics -> streaming
comparison -> result topic -> results table."""

from pyspark.sql import functions as F

from spreadscan.operators import enrich
from spreadscan.plans import loaders, transport
from spreadscan.schemas import RESULT_MESSAGE_FIELDS
from spreadscan.session import work_dir
from spreadscan.sources import tables, topics
from spreadscan.sources.inputs import read_table
from spreadscan.streaming import jobs
from tests.fixtures import feed, quote_json


def test_pages_to_results_table(spark, large_dir):
    data_dir = large_dir
    root = work_dir(spark, "t-pipeline")
    # 1. API pages into the lake.
    stored = loaders.load_market_data(read_table(spark, data_dir, "api_responses"), f"{root}/lake")
    intraday = stored["intraday"]
    # 2. The lake's intraday bars out to one quote topic per exchange, oldest first.
    store = f"{root}/topics"
    topics.write_topics(transport.quote_feed_records(intraday.drop("trade_date")), store, order_col="ts")
    a_ex, b_ex = pair = ["XKRN", "XHLD"]
    # made up for the test: an end-of-feed quote per topic so every window closes
    end = [(f"quotes.{m}", 0, 10**12, "2100-01-01 00:00:00", "ZZZ",
            quote_json("2100-01-01T00:00:00+0000", "ZZZ", m, 1.0)) for m in pair]
    feed(spark, end).write.mode("append").partitionBy("topic").parquet(store)
    # 3. Compare the two feeds and send the results to the result topic and a results table.
    cur = enrich.currency_lookup(read_table(spark, data_dir, "exchange_currencies"))
    rates = enrich.rate_lookup(read_table(spark, data_dir, "fx_rates"))
    results = jobs.arbitrage_stream(spark, store, cur, rates, a_ex, b_ex).where("symbol <> 'ZZZ'")
    sink_table = tables.TableTarget(path=f"{root}/results")
    jobs.arbitrage_to_sinks(results, f"{root}/checkpoint", a_ex, b_ex, topic_store=f"{root}/out",
                            table=sink_table)
    # 4. The result topic, read back and merged into a second results table.
    msgs, bad = transport.parse_result_messages(topics.read_topics(spark, f"{root}/out", ["arb.out"]))
    assert bad.count() == 0
    from_topic = tables.merge(msgs.select(*RESULT_MESSAGE_FIELDS, "msg_ts", "slot", "msg_offset"),
                              tables.TableTarget(path=f"{root}/results2"),
                              key=["date", "ticker", "price_diff_srcs"], order=["msg_ts", "slot", "msg_offset"])
    a = sorted(tuple(r) for r in tables.read(spark, sink_table).select(*RESULT_MESSAGE_FIELDS[:5]).collect())
    b = sorted(tuple(r) for r in from_topic.select(*RESULT_MESSAGE_FIELDS[:5]).collect())
    assert a == b and len(a) > 0
    assert all(r[2] == f"{a_ex}/{b_ex}" for r in a)
    # 5. Period figures from the lake's EOD bars, per exchange pair.
    from spreadscan.operators import eod as E

    eod = stored["eod"].where(F.col("symbol").isNotNull())
    figs = E.all_pair_figures(E.base_figures(eod, cur, rates))
    assert figs.count() > 0
    assert figs.where("exchange_a >= exchange_b").count() == 0

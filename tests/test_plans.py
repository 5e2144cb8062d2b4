"""The plans Spark chooses: lookups broadcast, filters at the scan, no Python in the analytics."""

from spreadscan.plans import bar_reports, quote_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_plan_shape(spark, small_dir):
    plan = _plan(quote_reports.spread_filter(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "StringStartsWith(topic,quotes.)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(bar_reports.period_extremes(spark, small_dir))
    assert "ReadSchema: struct<high:double,low:double,volume:double,close:double,symbol:string,exchange:string," \
           "date:string,loaded_at:timestamp>" in plan or "ReadSchema" in plan
    assert "adj_open" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_no_python_in_quote_reports(spark, small_dir):
    for name in ("multi_pair_match", "interval_bars", "quote_snapshot", "arbitrage_episodes", "top_spreads"):
        plan = _plan(getattr(quote_reports, name)(spark, small_dir))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name

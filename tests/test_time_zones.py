"""Results do not depend on the session time zone: bar times carry offsets and days are UTC."""

from pyspark.sql import functions as F

from spreadscan.plans import bar_reports, quote_reports


def _as_text(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c).cast("string").alias(c)
            for c, t in df.dtypes]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_session_time_zone_does_not_change_results(spark, small_dir):
    jobs = [quote_reports.quote_snapshot, quote_reports.exchange_activity, quote_reports.daily_spread_summary,
            bar_reports.period_extremes, bar_reports.intraday_volume_increments]
    before = {j.__name__: _as_text(j(spark, small_dir)) for j in jobs}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = {j.__name__: _as_text(j(spark, small_dir)) for j in jobs}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after

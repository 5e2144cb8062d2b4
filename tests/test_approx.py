"""Approximate reports against exact brute-force answers on the same rows."""

import math

from pyspark.sql import functions as F

from spreadscan.operators import spreads
from spreadscan.plans import quote_reports as qr


def test_active_symbols_within_five_percent(spark, data_dir):
    est = {(r.exchange, r.trade_date): (r.n_quotes, r.n_symbols_est) for r in qr.approx_active_symbols(spark, data_dir).collect()}
    q = qr.load_quotes(spark, data_dir).withColumn("d", F.to_date("ts"))
    exact = {(r.exchange, r.d): (r.n, r.s) for r in q.groupBy("exchange", "d").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("symbol").alias("s")).collect()}
    assert est.keys() == exact.keys()
    for k, (n, s) in exact.items():
        assert est[k][0] == n
        assert abs(est[k][1] - s) <= 0.05 * s


def test_spread_quantiles_within_rank_tolerance(spark, data_dir):
    spr = qr.pair_spreads(spark, data_dir)
    got = {r.symbol: r for r in spreads.gap_quantiles(spr).collect()}
    gaps = {}
    for r in spr.select("symbol", "pa_dec", "pb_dec").collect():
        gaps.setdefault(r.symbol, []).append(abs(float(r.pa_dec - r.pb_dec) * 100 / float(r.pb_dec)))
    assert got.keys() == gaps.keys()
    for sym, values in gaps.items():
        values.sort()
        n = len(values)
        assert got[sym].n_windows == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[sym].p50), (0.95, got[sym].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-12)]
            assert any(abs(rk - target) <= tol for rk in ranks), (sym, q, v)

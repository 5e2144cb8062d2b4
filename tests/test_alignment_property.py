"""Window alignment and spreads against a brute-force computation on random quotes."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spreadscan.operators import align, enrich, spreads
from spreadscan.operators.quotes import quotes_from_feed
from tests.fixtures import feed, lookups, quote_json

BASE = dt.datetime(2024, 1, 2, 10, 0, 0)
RATES = {"XNAS": decimal.Decimal(80), "XLON": decimal.Decimal(100)}

# made up for the test: quotes of two symbols on two exchanges within an hour, with
# repeated times, offsets shared across slots, and re-sent copies
quote = st.tuples(
    st.sampled_from(["XNAS", "XLON"]), st.sampled_from(["AAA", "BBB"]),
    st.integers(min_value=0, max_value=3600 - 1), st.integers(min_value=0, max_value=2),
    st.integers(min_value=0, max_value=30), st.sampled_from([1.0, 1.25, 1.5, 2.0]), st.booleans(),
)


def brute_force(rows):
    msgs = {}
    for ex, sym, sec, slot, off, price, _ in rows:
        t = BASE + dt.timedelta(seconds=sec)
        text = quote_json(t.strftime("%Y-%m-%dT%H:%M:%S+0000"), sym, ex, price)
        key = (f"quotes.{ex}", text)
        if key not in msgs or (slot, off) < msgs[key][0]:
            msgs[key] = ((slot, off), ex, sym, t, price)
    best = {}
    for (slot, off), ex, sym, t, price in msgs.values():
        w = BASE + dt.timedelta(minutes=(t - BASE).seconds // 900 * 15)
        k = (sym, w, ex)
        cand = (t, off, price)
        if k not in best or cand > best[k]:
            best[k] = cand
    out = {}
    for (sym, w, ex), (_, _, price) in best.items():
        if ex == "XNAS" and (sym, w, "XLON") in best:
            pa = decimal.Decimal(str(price)) * RATES["XNAS"]
            pb = decimal.Decimal(str(best[(sym, w, "XLON")][2])) * RATES["XLON"]
            out[(sym, w)] = (float(pa), float(pb), float(pa - pb))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(quote, min_size=1, max_size=40))
def test_window_spreads_match_brute_force(spark, rows):
    records = []
    for ex, sym, sec, slot, off, price, resend in rows:
        t = BASE + dt.timedelta(seconds=sec)
        text = quote_json(t.strftime("%Y-%m-%dT%H:%M:%S+0000"), sym, ex, price)
        stamp = t.strftime("%Y-%m-%d %H:%M:%S")
        records.append((f"quotes.{ex}", slot, off, stamp, sym, text))
        if resend:
            records.append((f"quotes.{ex}", slot + 1, off + 100, stamp, sym, text))
    cur, rates = lookups(spark)
    conv, _ = enrich.convert(quotes_from_feed(feed(spark, records)), enrich.currency_lookup(cur),
                             enrich.rate_lookup(rates))
    got = {(r.symbol, r.window_start): (r.price_a, r.price_b, r.spread)
           for r in spreads.spread_report(spreads.spreads(align.match_pair(conv, "XNAS", "XLON"), "XNAS",
                                                          "XLON")).collect()}
    want = brute_force([(ex, sym, sec, slot, off, price, False) for ex, sym, sec, slot, off, price, _ in rows]
                       + [(ex, sym, sec, slot + 1, off + 100, price, False)
                          for ex, sym, sec, slot, off, price, resend in rows if resend])
    assert got == want

"""Request ranges and grids against a plain-Python reading of the request rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spreadscan.operators import requests as R

AS_OF = dt.date(2024, 3, 20)
item = st.sampled_from(["XNAS", " xlon", "XNAS ", "", "ab.c", "AB.C", " d"])
dates = st.sampled_from(["2024-03-01", " 2024-03-05", "2024-02-29", "bad", "", "2024-3-7"])
request = st.tuples(st.lists(item, max_size=4), st.lists(item, max_size=4), st.sampled_from(["T-n", "list", "x"]),
                    st.sampled_from(["5", " 10 ", "-2", "ten", "1.5", ""]), st.lists(dates, max_size=4))


def model(exs, tks, mode, n, ds):
    def clean(xs):
        out = []
        for x in xs:
            x = x.strip().upper()
            if x and x not in out:
                out.append(x)
        return out

    start = end = None
    if mode == "T-n" and n.strip().lstrip("+-").isdigit():
        start, end = AS_OF - dt.timedelta(days=int(n.strip())), AS_OF
    elif mode == "list":
        parsed = []
        for d in ds:
            d = d.strip()
            try:
                parsed.append(dt.date.fromisoformat(d) if len(d) == 10 else None)
            except ValueError:
                parsed.append(None)
        parsed = [p for p in parsed if p]
        if parsed:
            start, end = min(parsed), max(parsed)
    return {(e, t) for e in clean(exs) for t in clean(tks)}, start, end


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(request, min_size=1, max_size=5))
def test_grid_and_lookback_match_the_rules(spark, reqs):
    rows = [(i, "eod", ",".join(e), ",".join(t), m, n, ",".join(d), None, AS_OF) for i, (e, t, m, n, d) in enumerate(reqs)]
    df = spark.createDataFrame(rows, "request_id bigint, dataset string, exchanges_list string, tickers_list string, "
                                     "autodate string, autodate_n string, tradedate_list string, interval string, "
                                     "as_of date")
    lb = {r.request_id: (r.date_from, r.date_to) for r in R.lookback(df).collect()}
    grid = {}
    for r in R.grid(df).collect():
        grid.setdefault(r.request_id, set()).add((r.exchange, r.symbol))
    for i, req in enumerate(reqs):
        pairs, start, end = model(*req)
        assert lb[i] == (start, end)
        assert grid.get(i, set()) == pairs

"""Reference SQL (DuckDB dialect) for jobs over stored bars, pages, requests and topics,
used by the tests. Each constant computes what the job of the same name returns."""

from spreadscan.plans.quote_reports_sql import DAY_RATES_CTE

_LATEST_EOD = """
WITH p AS (
  SELECT *, try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts FROM eod_bars
), inp AS (
  SELECT * FROM p WHERE symbol IS NOT NULL AND ts IS NOT NULL
    AND CAST(ts AS DATE) BETWEEN DATE '2024-03-04' AND DATE '2024-03-29'
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, symbol, exchange
                                 ORDER BY loaded_at DESC NULLS LAST, volume DESC NULLS LAST,
                                          close DESC NULLS LAST,
                                          open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adj_high DESC NULLS LAST, adj_low DESC NULLS LAST, adj_close DESC NULLS LAST, adj_open DESC NULLS LAST, adj_volume DESC NULLS LAST, split_factor DESC NULLS LAST, dividend DESC NULLS LAST) AS r
    FROM inp) WHERE r = 1
)
"""

PERIOD_EXTREMES_SQL = _LATEST_EOD + """
SELECT symbol, exchange, max(high) AS max_high, min(low) AS min_low, max(high) - min(low) AS price_range,
       count(*) AS n_days
FROM latest GROUP BY 1, 2
"""

PERIOD_AVERAGES_SQL = _LATEST_EOD + """
SELECT symbol, exchange, avg(close) AS avg_close, avg(volume) AS avg_volume, sum(volume) AS total_volume,
       sum(dividend) AS total_dividend, count(*) AS n_days
FROM latest GROUP BY 1, 2
"""

_FIGURES = _LATEST_EOD + """
, cur0 AS (
  SELECT DISTINCT NULLIF(trim(mic), '') AS mic, NULLIF(trim(country), '') AS country,
         NULLIF(trim(currency), '') AS currency FROM exchange_currencies
), cur AS (
  SELECT mic, CASE WHEN count(DISTINCT currency) = 1 THEN max(currency) END AS currency FROM cur0 GROUP BY mic
), fx0 AS (
  SELECT DISTINCT NULLIF(trim(currency), '') AS currency, CAST(rate AS DECIMAL(18,6)) AS rate FROM fx_rates
), fx AS (
  SELECT currency, CASE WHEN count(DISTINCT rate) = 1 THEN max(rate) END AS rate FROM fx0 GROUP BY currency
), conv AS (
  SELECT l.*, f.rate FROM latest l JOIN cur c ON l.exchange = c.mic JOIN fx f ON c.currency = f.currency
  WHERE f.rate > 0
), figs AS (
  SELECT symbol, exchange,
         max(CAST(high AS DECIMAL(18,6)) * CAST(rate AS DECIMAL(38,6))) AS mx,
         min(CAST(low AS DECIMAL(18,6)) * CAST(rate AS DECIMAL(38,6))) AS mn,
         avg(CAST(close AS DECIMAL(18,6)) * CAST(rate AS DECIMAL(38,6))) AS me
  FROM conv GROUP BY 1, 2
)
"""

PERIOD_SPREAD_SQL = _FIGURES + """
SELECT a.symbol, CAST(a.mx - b.mx AS DOUBLE) AS diff_max, CAST(a.mn - b.mn AS DOUBLE) AS diff_min,
       CAST(a.me - b.me AS DOUBLE) AS diff_mean, CAST(greatest(a.mx - b.mn, b.mx - a.mn) AS DOUBLE) AS widest_gap
FROM figs a JOIN figs b ON a.symbol = b.symbol WHERE a.exchange = 'XKRN' AND b.exchange = 'XHLD'
"""

ARBITRAGE_BATCH_SQL = _FIGURES + """
SELECT a.symbol, a.exchange AS exchange_a, b.exchange AS exchange_b,
       CAST(a.mx - b.mx AS DOUBLE) AS diff_max, CAST(a.mn - b.mn AS DOUBLE) AS diff_min,
       CAST(a.me - b.me AS DOUBLE) AS diff_mean, CAST(greatest(a.mx - b.mn, b.mx - a.mn) AS DOUBLE) AS widest_gap
FROM figs a JOIN figs b ON a.symbol = b.symbol AND a.exchange < b.exchange
"""

CONFORM_EOD_SQL = """
SELECT open, high, low, close, volume, adj_high, adj_low, adj_close, adj_open, adj_volume, split_factor,
       dividend, symbol, exchange, date
FROM eod_bars
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  AND split_factor IS NOT NULL AND dividend IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
  AND date IS NOT NULL
"""

INTRADAY_VOLUME_INCREMENTS_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, symbol, exchange
                                 ORDER BY loaded_at DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, last DESC NULLS LAST) AS r
    FROM intraday_bars) WHERE r = 1
), t AS (
  SELECT symbol, exchange, try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts, volume FROM l
  WHERE volume IS NOT NULL
)
SELECT symbol, exchange, ts, volume,
       volume - coalesce(lag(volume) OVER (PARTITION BY symbol, exchange, CAST(ts AS DATE) ORDER BY ts), 0)
         AS increment
FROM t WHERE ts IS NOT NULL
"""

EOD_INTRADAY_RECONCILE_SQL = """
WITH il AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, symbol, exchange
                                 ORDER BY loaded_at DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, last DESC NULLS LAST, volume DESC NULLS LAST) AS r
    FROM intraday_bars WHERE close IS NOT NULL) WHERE r = 1
), idays AS (
  SELECT symbol, exchange, CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS DATE) AS d, max(close) AS intraday_close
  FROM il WHERE try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL GROUP BY 1, 2, 3
), el AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, symbol, exchange
                                 ORDER BY loaded_at DESC NULLS LAST, volume DESC NULLS LAST,
                                          close DESC NULLS LAST,
                                          open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adj_high DESC NULLS LAST, adj_low DESC NULLS LAST, adj_close DESC NULLS LAST, adj_open DESC NULLS LAST, adj_volume DESC NULLS LAST, split_factor DESC NULLS LAST, dividend DESC NULLS LAST) AS r
    FROM eod_bars) WHERE r = 1
), edays AS (
  SELECT symbol, exchange, try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts, close FROM el
  WHERE try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
), j AS (
  SELECT i.symbol, i.exchange, i.d, i.intraday_close,
         (SELECT arg_max(struct_pack(c := e.close), e.ts).c FROM edays e
          WHERE e.symbol = i.symbol AND e.exchange = i.exchange AND CAST(e.ts AS DATE) < i.d) AS eod_close
  FROM idays i
)
SELECT symbol, exchange, d AS trade_date, intraday_close, eod_close,
       coalesce(intraday_close = eod_close, false) AS match
FROM j
"""

CROSS_LISTED_SYMBOLS_SQL = """
WITH t AS (
  SELECT DISTINCT symbol, trim(stock_exchange.mic) AS mic FROM tickers
  WHERE symbol IS NOT NULL AND stock_exchange.mic IS NOT NULL
)
SELECT symbol, count(*) AS n_exchanges, list_sort(list(mic)) AS mics FROM t GROUP BY symbol HAVING count(*) >= 2
"""

LOOKBACK_WINDOW_SQL = """
WITH d AS (
  SELECT request_id, autodate, as_of,
         CASE WHEN regexp_full_match(trim(autodate_n), '[+-]?[0-9]{1,9}') THEN CAST(trim(autodate_n) AS INTEGER) END AS n,
         list_filter(list_transform(list_filter(list_transform(string_split(tradedate_list, ','), lambda x: trim(x)),
                                                lambda x: x <> ''), lambda x: TRY_CAST(x AS DATE)), lambda x: x IS NOT NULL) AS ds
  FROM load_requests
), r AS (
  SELECT request_id,
         CASE WHEN autodate = 'T-n' AND n IS NOT NULL THEN CAST(as_of - n * INTERVAL 1 DAY AS DATE)
              WHEN autodate = 'list' AND len(ds) > 0 THEN list_min(ds) END AS date_from,
         CASE WHEN autodate = 'T-n' AND n IS NOT NULL THEN as_of
              WHEN autodate = 'list' AND len(ds) > 0 THEN list_max(ds) END AS date_to
  FROM d
)
SELECT request_id, date_from, date_to, date_from IS NOT NULL AS valid FROM r
"""

REQUEST_GRID_SQL = """
WITH lb AS (""" + LOOKBACK_WINDOW_SQL + """
), e AS (
  SELECT DISTINCT request_id, upper(trim(x)) AS exchange
  FROM load_requests, unnest(string_split(exchanges_list, ',')) AS u(x) WHERE trim(x) <> ''
), s AS (
  SELECT DISTINCT request_id, upper(trim(x)) AS symbol
  FROM load_requests, unnest(string_split(tickers_list, ',')) AS u(x) WHERE trim(x) <> ''
)
SELECT l.request_id, l.dataset, e.exchange, s.symbol, l.interval, lb.date_from, lb.date_to
FROM load_requests l JOIN e USING (request_id) JOIN s USING (request_id) JOIN lb USING (request_id)
"""

TRADE_FILTER_SQL = """
WITH g AS (""" + REQUEST_GRID_SQL + """
)
SELECT b.* FROM eod_bars b
WHERE EXISTS (
  SELECT 1 FROM g WHERE g.dataset = 'eod' AND g.date_from IS NOT NULL AND g.exchange = b.exchange
    AND g.symbol = b.symbol
    AND CAST(try_strptime(b.date, '%Y-%m-%dT%H:%M:%S%z') AS DATE) BETWEEN g.date_from AND g.date_to)
"""

RESPONSE_REJECTS_SQL = """
WITH v AS (
  SELECT *, coalesce(json_valid(body), false) AS ok FROM api_responses
), good AS (
  SELECT response_id, json_type(body) = 'OBJECT' AS obj, body FROM v WHERE ok
), objs AS (
  SELECT response_id, json_type(body, '$.data') = 'ARRAY' AS arr, body FROM good WHERE obj
), arrs AS (
  SELECT response_id, json_array_length(body, '$.data') AS n,
         TRY_CAST(json_extract(body, '$.pagination.count') AS BIGINT) AS cnt
  FROM objs WHERE arr
), a AS (
  SELECT v.response_id, v.dataset, v.http_status, v.ok, coalesce(good.obj, false) AS obj, arrs.n, arrs.cnt
  FROM v LEFT JOIN good USING (response_id) LEFT JOIN arrs USING (response_id)
)
SELECT response_id, dataset, http_status,
       CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT ok THEN 'invalid_json' WHEN NOT obj OR n IS NULL THEN 'no_envelope'
            WHEN cnt IS NOT NULL AND cnt <> n THEN 'count_mismatch' END AS reason
FROM a
WHERE http_status IS NULL OR http_status <> 200 OR NOT ok OR NOT obj OR n IS NULL
   OR (cnt IS NOT NULL AND cnt <> n)
"""

_PAGE_PLAN = """
WITH v AS (
  SELECT *, coalesce(json_valid(body), false) AS ok FROM api_responses
), okv AS (
  SELECT * FROM v WHERE ok
), objv AS (
  SELECT * FROM okv WHERE json_type(body) = 'OBJECT'
), fp AS (
  SELECT response_id, request_id, dataset, exchange, symbol,
         TRY_CAST(json_extract(body, '$.pagination.total') AS BIGINT) AS total,
         TRY_CAST(json_extract(body, '$.pagination.limit') AS BIGINT) AS lim
  FROM objv WHERE page_offset = 0 AND http_status = 200
), plan AS (
  SELECT response_id, request_id, dataset, exchange, symbol, o AS page_offset, lim AS page_limit
  FROM fp, LATERAL range(0, total, lim) AS t(o)
  WHERE total > 0 AND lim > 0
), got AS (
  SELECT DISTINCT request_id, dataset, exchange, symbol, page_offset FROM v WHERE http_status = 200 AND ok
)
"""

PAGE_PLAN_SQL = _PAGE_PLAN + """
SELECT p.*, EXISTS (SELECT 1 FROM got g WHERE g.request_id IS NOT DISTINCT FROM p.request_id
                    AND g.dataset IS NOT DISTINCT FROM p.dataset AND g.exchange IS NOT DISTINCT FROM p.exchange
                    AND g.symbol IS NOT DISTINCT FROM p.symbol AND g.page_offset = p.page_offset) AS fetched
FROM plan p
"""

MISSING_PAGES_SQL = """
SELECT DISTINCT request_id, dataset, exchange, symbol, page_offset, page_limit FROM (""" + PAGE_PLAN_SQL + """
) WHERE NOT fetched
"""

REQUEST_COVERAGE_SQL = """
WITH g AS (""" + REQUEST_GRID_SQL + """
), v AS (
  SELECT *, coalesce(json_valid(body), false) AS ok FROM api_responses WHERE request_id IS NOT NULL
), objs AS (
  SELECT response_id, body FROM v WHERE ok
), o2 AS (
  SELECT response_id, body FROM objs WHERE json_type(body) = 'OBJECT'
), arr AS (
  SELECT response_id, json_array_length(body, '$.data') AS n FROM o2 WHERE json_type(body, '$.data') = 'ARRAY'
), a AS (
  SELECT v.request_id, v.exchange, v.symbol, count(*) AS n_pages,
         count(*) FILTER (WHERE v.http_status = 200 AND arr.n IS NOT NULL) AS n_ok,
         sum(CASE WHEN v.http_status = 200 AND arr.n IS NOT NULL THEN arr.n ELSE 0 END) AS n_rows
  FROM v LEFT JOIN arr USING (response_id) GROUP BY 1, 2, 3
)
SELECT g.request_id, g.exchange, g.symbol, coalesce(a.n_pages, 0) AS n_pages, coalesce(a.n_ok, 0) AS n_ok,
       CAST(coalesce(a.n_rows, 0) AS BIGINT) AS n_rows
FROM g LEFT JOIN a ON g.request_id = a.request_id AND g.exchange = a.exchange AND g.symbol = a.symbol
"""

PRICE_MESSAGE_SQL = """
WITH r AS (
  SELECT DISTINCT topic, slot, msg_offset, decode(msg_value) AS v FROM feed_messages WHERE starts_with(topic, 'pm.')
), s AS (SELECT *, string_split(v, ',') AS f FROM r)
SELECT topic, slot, msg_offset, NULLIF(f[1], '') AS date, NULLIF(f[2], '') AS ticker, NULLIF(f[3], '') AS exchange,
       NULLIF(f[4], '') AS prc_open, NULLIF(f[5], '') AS prc_high, NULLIF(f[6], '') AS prc_low
FROM s WHERE len(f) = 6
"""

RESULT_WRITER_SQL = """
WITH r AS (
  SELECT slot, msg_offset, msg_ts, string_split(decode(msg_value), ',') AS f
  FROM feed_messages WHERE topic = 'arb.results'
), k AS (
  SELECT NULLIF(f[1], '') AS date, NULLIF(f[2], '') AS ticker, NULLIF(f[3], '') AS price_diff_srcs,
         NULLIF(f[4], '') AS price_diff_vals, NULLIF(f[5], '') AS price_diff_prc, NULLIF(f[6], '') AS batch_id,
         row_number() OVER (PARTITION BY NULLIF(f[1], ''), NULLIF(f[2], ''), NULLIF(f[3], '')
                            ORDER BY msg_ts DESC, slot DESC, msg_offset DESC) AS rn
  FROM r WHERE len(f) = 6
)
SELECT date, ticker, price_diff_srcs, price_diff_vals, price_diff_prc, batch_id FROM k WHERE rn = 1
"""

TOPIC_SCAN_SQL = """
SELECT DISTINCT decode(msg_key) AS key, decode(msg_value) AS value, topic, slot, msg_offset, msg_ts
FROM feed_messages WHERE topic = 'quotes.XKRN'
"""

ROW_COUNT_SQL = """
SELECT topic, count(*) AS n_rows, count(DISTINCT (slot, msg_offset)) AS n_records, count(DISTINCT msg_key) AS n_keys
FROM feed_messages GROUP BY topic
"""

PREVIEW_SQL = """
SELECT * FROM eod_bars
ORDER BY exchange NULLS FIRST, symbol NULLS FIRST, date NULLS FIRST, loaded_at NULLS FIRST, open NULLS FIRST,
         high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST, adj_high NULLS FIRST,
         adj_low NULLS FIRST, adj_close NULLS FIRST, adj_open NULLS FIRST, adj_volume NULLS FIRST,
         split_factor NULLS FIRST, dividend NULLS FIRST
LIMIT 20
"""

LAKE_SCAN_SQL = """
SELECT open, high, low, close, volume, adj_high, adj_low, adj_close, adj_open, adj_volume, split_factor, dividend,
       symbol, exchange, date, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY date, symbol, exchange
                               ORDER BY loaded_at DESC NULLS LAST, volume DESC NULLS LAST,
                                        close DESC NULLS LAST,
                                          open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adj_high DESC NULLS LAST, adj_low DESC NULLS LAST, adj_close DESC NULLS LAST, adj_open DESC NULLS LAST, adj_volume DESC NULLS LAST, split_factor DESC NULLS LAST, dividend DESC NULLS LAST) AS r
  FROM eod_bars
  WHERE exchange IN ('XKRN', 'XHLD', 'XFRN')
    AND CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS DATE) BETWEEN DATE '2024-03-04' AND DATE '2024-03-15'
) WHERE r = 1
"""

JDBC_SCAN_SQL = """
SELECT * FROM eod_bars
WHERE exchange IN ('XKRN', 'XHLD') AND substr(date, 1, 10) BETWEEN '2024-03-11' AND '2024-03-15'
"""

JDBC_KEYED_MERGE_SQL = """
SELECT open, high, low, close, volume, adj_high, adj_low, adj_close, adj_open, adj_volume, split_factor, dividend,
       symbol, exchange, date, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY date, symbol, exchange
                               ORDER BY loaded_at DESC NULLS LAST, volume DESC NULLS LAST,
                                        close DESC NULLS LAST,
                                          open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adj_high DESC NULLS LAST, adj_low DESC NULLS LAST, adj_close DESC NULLS LAST, adj_open DESC NULLS LAST, adj_volume DESC NULLS LAST, split_factor DESC NULLS LAST, dividend DESC NULLS LAST) AS r
  FROM eod_bars WHERE date IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
) WHERE r = 1
"""

FETCH_PLAN_SQL = """
WITH g AS (""" + REQUEST_GRID_SQL + """
), w AS (
  SELECT DISTINCT exchange, symbol, CAST(d AS DATE) AS day
  FROM (SELECT * FROM g WHERE dataset = 'eod' AND date_from <= date_to),
       LATERAL generate_series(CAST(date_from AS TIMESTAMP), CAST(date_to AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
  WHERE isodow(d) < 6
), h AS (
  SELECT DISTINCT exchange, symbol, CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS DATE) AS day FROM eod_bars
), m AS (
  SELECT *, lag(day) OVER (PARTITION BY exchange, symbol ORDER BY day) AS prev FROM w
  WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.exchange = w.exchange AND h.symbol = w.symbol AND h.day = w.day)
), r AS (
  SELECT *, sum(CASE WHEN day - prev = 1 OR (isodow(prev) = 5 AND day - prev = 3) THEN 0 ELSE 1 END)
              OVER (PARTITION BY exchange, symbol ORDER BY day) AS run FROM m
)
SELECT exchange, symbol, min(day) AS date_from, max(day) AS date_to, count(*) AS n_days
FROM r GROUP BY exchange, symbol, run
"""

LAKE_PERIOD_REPORT_SQL = _LATEST_EOD + DAY_RATES_CTE + """
, conv AS (
  SELECT b.symbol, b.exchange, b.volume, CAST(b.high AS DECIMAL(18,6)) * CAST(h.rate AS DECIMAL(38,6)) AS hi,
         CAST(b.low AS DECIMAL(18,6)) * CAST(h.rate AS DECIMAL(38,6)) AS lo, b.close * CAST(h.rate AS DOUBLE) AS cl
  FROM (SELECT l.*, m.currency, CAST(l.ts AS DATE) AS day FROM latest l JOIN mics m ON l.exchange = m.mic) b
  ASOF JOIN hist h ON b.currency = h.currency AND b.day >= h.rate_date
), e AS (
  SELECT *, max(hi) OVER (PARTITION BY symbol) AS top, min(lo) OVER (PARTITION BY symbol) AS bottom FROM conv
)
SELECT symbol, count(DISTINCT exchange) AS n_exchanges, count(*) AS n_bars, avg(cl) AS avg_close,
       sum(cl * volume) AS total_value, CAST(max(hi) AS DOUBLE) AS max_high, min(exchange) FILTER (hi = top) AS max_exchange,
       CAST(min(lo) AS DOUBLE) AS min_low, min(exchange) FILTER (lo = bottom) AS min_exchange,
       CAST(max(hi) - min(lo) AS DOUBLE) AS price_gap
FROM e GROUP BY symbol
"""

"""Reference SQL (DuckDB dialect) for the quote reports, used by the tests.

Each constant computes the same result as the job of the same name in
:mod:`spreadscan.plans.quote_reports`, over views named after the input tables.
"""

# Usable quotes, one per (topic, msg_value): lowest (slot, msg_offset) kept.
QUOTES_CTE = """
WITH rec AS (
  SELECT topic, slot, msg_offset, msg_ts, msg_value,
         row_number() OVER (PARTITION BY topic, msg_value ORDER BY slot, msg_offset) AS rn
  FROM feed_messages WHERE starts_with(topic, 'quotes.')
), msg AS (
  SELECT topic, slot, msg_offset, msg_ts, TRY(decode(msg_value)) AS v FROM rec WHERE rn = 1
), parsed AS (
  SELECT topic, slot, msg_offset, msg_ts,
         json_extract_string(v, '$.symbol') AS symbol,
         json_extract_string(v, '$.exchange') AS exchange,
         try_strptime(json_extract_string(v, '$.date'), '%Y-%m-%dT%H:%M:%S%z') AS ts,
         TRY_CAST(json_extract(v, '$.last') AS DOUBLE) AS price,
         TRY_CAST(json_extract(v, '$.volume') AS DOUBLE) AS volume
  FROM msg WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), quotes AS (
  SELECT * FROM parsed
  WHERE ts IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL AND price > 0
), cur0 AS (
  SELECT DISTINCT NULLIF(trim(mic), '') AS mic, NULLIF(trim(country), '') AS country,
         NULLIF(trim(currency), '') AS currency
  FROM exchange_currencies
), cur AS (
  SELECT mic, CASE WHEN count(DISTINCT currency) = 1 THEN max(currency) END AS currency FROM cur0 GROUP BY mic
), fx0 AS (
  SELECT DISTINCT NULLIF(trim(currency), '') AS currency, CAST(rate AS DECIMAL(18,6)) AS rate FROM fx_rates
), fx AS (
  SELECT currency, CASE WHEN count(DISTINCT rate) = 1 THEN max(rate) END AS rate FROM fx0 GROUP BY currency
), conv AS (
  SELECT q.*, c.currency, f.rate,
         CAST(q.price AS DECIMAL(18,6)) * CAST(f.rate AS DECIMAL(38,6)) AS price_base
  FROM quotes q JOIN cur c ON q.exchange = c.mic JOIN fx f ON c.currency = f.currency
  WHERE f.rate > 0
), win AS (
  SELECT *, to_timestamp(floor(epoch(ts) / 900) * 900) AS window_start,
         row_number() OVER (PARTITION BY symbol, exchange, to_timestamp(floor(epoch(ts) / 900) * 900)
                            ORDER BY ts DESC, msg_offset DESC, price DESC) AS wrn
  FROM conv
), pair AS (
  SELECT a.symbol, a.window_start, a.price_base AS pa, b.price_base AS pb
  FROM win a JOIN win b ON a.symbol = b.symbol AND a.window_start = b.window_start
  WHERE a.exchange = 'XKRN' AND b.exchange = 'XHLD' AND a.wrn = 1 AND b.wrn = 1
)
"""

PRICE_SPREAD_SQL = QUOTES_CTE + """
SELECT window_start, symbol, CAST(pa AS DOUBLE) AS price_a, CAST(pb AS DOUBLE) AS price_b,
       CAST(pa - pb AS DOUBLE) AS spread, 100 * CAST(pa - pb AS DOUBLE) / CAST(pb AS DOUBLE) AS spread_pct,
       CASE WHEN pa > pb THEN 'XHLD' WHEN pa < pb THEN 'XKRN' END AS buy_exchange
FROM pair
"""

SPREAD_FILTER_SQL = PRICE_SPREAD_SQL + " WHERE pa <> pb"

CROSS_EXCHANGE_MATCH_SQL = QUOTES_CTE + """
, lw AS (
  SELECT *, to_timestamp(floor(epoch(ts) / 900) * 900) AS ws,
         row_number() OVER (PARTITION BY symbol, exchange, to_timestamp(floor(epoch(ts) / 900) * 900)
                            ORDER BY ts DESC, msg_offset DESC, price DESC) AS r
  FROM quotes WHERE exchange IN ('XKRN', 'XHLD')
)
SELECT a.symbol, a.ws AS window_start, a.price AS price_a_local, b.price AS price_b_local,
       a.ts AS ts_a, b.ts AS ts_b
FROM lw a JOIN lw b ON a.symbol = b.symbol AND a.ws = b.ws
WHERE a.exchange = 'XKRN' AND b.exchange = 'XHLD' AND a.r = 1 AND b.r = 1
"""

MULTI_PAIR_MATCH_SQL = QUOTES_CTE + """
SELECT a.symbol, a.window_start, a.exchange AS exchange_a, b.exchange AS exchange_b,
       CAST(a.price_base AS DOUBLE) AS price_a, CAST(b.price_base AS DOUBLE) AS price_b,
       CAST(a.price_base - b.price_base AS DOUBLE) AS spread,
       100 * CAST(a.price_base - b.price_base AS DOUBLE) / CAST(b.price_base AS DOUBLE) AS spread_pct
FROM win a JOIN win b ON a.symbol = b.symbol AND a.window_start = b.window_start
WHERE a.wrn = 1 AND b.wrn = 1 AND a.exchange < b.exchange
"""

DAILY_SPREAD_SUMMARY_SQL = QUOTES_CTE + """
SELECT symbol, CAST(window_start AS DATE) AS trade_date, count(*) AS n_windows,
       count(*) FILTER (WHERE pa <> pb) AS n_nonzero,
       max(abs(100 * (pa - pb) / pb)) AS max_abs_pct, avg(100 * (pa - pb) / pb) AS mean_pct
FROM pair GROUP BY 1, 2
"""

TOP_SPREADS_SQL = QUOTES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY abs(100 * (pa - pb) / pb) DESC, symbol, window_start) AS INTEGER) AS top_rank,
       symbol, window_start, CAST(pa AS DOUBLE) AS price_a, CAST(pb AS DOUBLE) AS price_b,
       100 * CAST(pa - pb AS DOUBLE) / CAST(pb AS DOUBLE) AS spread_pct
FROM pair ORDER BY top_rank LIMIT 10
"""

ARBITRAGE_EPISODES_SQL = QUOTES_CTE + """
, nz AS (
  SELECT symbol, window_start, CAST(sign(pa - pb) AS INTEGER) AS sign,
         abs(100 * (pa - pb) / pb) AS abs_pct, CAST(epoch(window_start) / 900 AS BIGINT) AS idx
  FROM pair WHERE pa <> pb
), runs AS (
  SELECT *, idx - row_number() OVER (PARTITION BY symbol, sign ORDER BY idx) AS run FROM nz
)
SELECT symbol, min(window_start) AS episode_start, max(window_start) + INTERVAL 15 MINUTE AS episode_end,
       count(*) AS n_windows, sign, max(abs_pct) AS max_abs_pct
FROM runs GROUP BY symbol, sign, run
"""

INTERVAL_BARS_SQL = QUOTES_CTE + """
, w AS (SELECT *, to_timestamp(floor(epoch(ts) / 900) * 900) AS ws FROM quotes)
SELECT symbol, exchange, ws AS window_start,
       arg_min(price, (ts, -msg_offset, -price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, msg_offset, price)) AS close,
       sum(coalesce(volume, 0)) AS volume, count(*) AS n_quotes
FROM w GROUP BY 1, 2, 3
"""

EXCHANGE_ACTIVITY_SQL = QUOTES_CTE + """
SELECT exchange, CAST(ts AS DATE) AS trade_date, count(*) AS n_quotes, count(DISTINCT symbol) AS n_symbols,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE msg_ts > ts + INTERVAL 30 MINUTE) AS late_quotes
FROM quotes GROUP BY 1, 2
"""

QUOTE_SNAPSHOT_SQL = QUOTES_CTE + """
, s AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, exchange ORDER BY ts DESC, msg_offset DESC, price DESC) AS r
  FROM conv WHERE ts < TIMESTAMPTZ '2024-03-20 00:00:00+00'
)
SELECT symbol, exchange, ts, price, CAST(price_base AS DOUBLE) AS price_base,
       CAST(floor((epoch(TIMESTAMPTZ '2024-03-20 00:00:00+00') - epoch(ts)) / 60) AS BIGINT) AS age_min
FROM s WHERE r = 1
"""

CURRENCY_ENRICH_SQL = QUOTES_CTE + """
SELECT q.topic, q.slot, q.msg_offset, q.symbol, q.exchange, q.ts, q.price, c.currency
FROM quotes q LEFT JOIN cur c ON q.exchange = c.mic
"""

FX_ENRICH_SQL = QUOTES_CTE + """
SELECT q.topic, q.slot, q.msg_offset, q.symbol, q.exchange, q.ts, q.price, c.currency, f.rate
FROM quotes q LEFT JOIN cur c ON q.exchange = c.mic LEFT JOIN fx f ON c.currency = f.currency
"""

PRICE_NORMALIZE_SQL = QUOTES_CTE + """
SELECT topic, slot, msg_offset, symbol, exchange, ts, price, price_base,
       round(CAST(price_base AS DOUBLE) / (SELECT CAST(rate AS DOUBLE) FROM fx WHERE currency = 'USD'), 6) AS price_usd
FROM conv
"""

REJECTED_QUOTES_SQL = """
WITH m AS (
  SELECT DISTINCT topic, msg_value FROM feed_messages WHERE starts_with(topic, 'quotes.')
), t AS (
  SELECT topic, TRY(decode(msg_value)) AS v FROM m
), t2 AS (
  SELECT topic, v, coalesce(json_valid(v), false) AS ok FROM t
), good AS (
  SELECT topic, v FROM t2 WHERE ok
), p AS (
  SELECT topic, json_type(v) = 'OBJECT' AS obj,
         try_strptime(json_extract_string(v, '$.date'), '%Y-%m-%dT%H:%M:%S%z') AS ts,
         TRY_CAST(json_extract(v, '$.last') AS DOUBLE) AS last,
         json_extract_string(v, '$.exchange') AS exchange
  FROM good
  UNION ALL
  SELECT topic, false, NULL, NULL, NULL FROM t2 WHERE NOT ok
), cur0 AS (
  SELECT DISTINCT NULLIF(trim(mic), '') AS mic, NULLIF(trim(country), '') AS country,
         NULLIF(trim(currency), '') AS currency FROM exchange_currencies
), cur AS (
  SELECT mic, CASE WHEN count(DISTINCT currency) = 1 THEN max(currency) END AS currency FROM cur0 GROUP BY mic
), fx0 AS (
  SELECT DISTINCT NULLIF(trim(currency), '') AS currency, rate FROM fx_rates
), fx AS (
  SELECT currency, CASE WHEN count(DISTINCT rate) = 1 THEN max(rate) END AS rate FROM fx0 GROUP BY currency
), r AS (
  SELECT p.topic,
         CASE WHEN NOT obj THEN 'not_json' WHEN ts IS NULL THEN 'bad_time'
              WHEN last IS NULL OR last <= 0 THEN 'no_price' WHEN c.currency IS NULL THEN 'no_currency'
              WHEN f.rate IS NULL OR f.rate <= 0 THEN 'no_rate' END AS reason
  FROM p LEFT JOIN cur c ON p.exchange = c.mic LEFT JOIN fx f ON c.currency = f.currency
)
SELECT topic, reason, count(*) AS n FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""

FEED_DEDUPE_SQL = """
SELECT msg_key, msg_value, topic, slot, msg_offset, msg_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, msg_value ORDER BY msg_ts, slot, msg_offset) AS r
  FROM feed_messages) WHERE r = 1
"""

SPREAD_ALERTS_SQL = """
SELECT *, CASE WHEN sign > 0 THEN 'XHLD' ELSE 'XKRN' END AS buy_exchange FROM (""" + ARBITRAGE_EPISODES_SQL + """
) WHERE n_windows >= 2 AND max_abs_pct >= 0.1
"""

# One currency for each MIC, and each currency's usable rates by day.
DAY_RATES_CTE = """
, mics AS (
  SELECT trim(mic) AS mic, max(NULLIF(trim(currency), '')) AS currency FROM exchange_currencies GROUP BY 1
  HAVING count(DISTINCT NULLIF(trim(currency), '')) = 1
), hist AS (
  SELECT DISTINCT trim(currency) AS currency, rate_date, rate FROM fx_rate_history WHERE rate > 0
)
"""

_DAY_WINDOWS = QUOTES_CTE + DAY_RATES_CTE + """
, dayconv AS (
  SELECT q.*, CAST(q.price AS DECIMAL(18,6)) * CAST(h.rate AS DECIMAL(38,6)) AS p,
         to_timestamp(floor(epoch(q.ts) / 900) * 900) AS ws
  FROM (SELECT q.*, m.currency, CAST(q.ts AS DATE) AS day FROM quotes q JOIN mics m ON q.exchange = m.mic) q
  ASOF JOIN hist h ON q.currency = h.currency AND q.day >= h.rate_date
), dw AS (
  SELECT symbol, exchange, ws, arg_max(p, (ts, msg_offset, price)) AS p, sum(coalesce(volume, 0)) AS v
  FROM dayconv GROUP BY 1, 2, 3
)
"""

ARBITRAGE_POTENTIAL_SQL = _DAY_WINDOWS + """
SELECT a.symbol, CAST(a.ws AS DATE) AS trade_date, a.exchange AS exchange_a, b.exchange AS exchange_b,
       count(*) AS n_windows, sum(least(a.v, b.v)) AS tradable_volume,
       sum(CAST(abs(a.p - b.p) AS DOUBLE) * least(a.v, b.v)) AS potential
FROM dw a JOIN dw b ON a.symbol = b.symbol AND a.ws = b.ws AND a.exchange < b.exchange
WHERE a.p <> b.p GROUP BY 1, 2, 3, 4
"""

REVIEWED_SPREADS_SQL = _DAY_WINDOWS + """
SELECT a.symbol, a.ws AS window_start, 100 * CAST(a.p - b.p AS DOUBLE) / CAST(b.p AS DOUBLE) AS pct
FROM dw a JOIN dw b ON a.symbol = b.symbol AND a.ws = b.ws
WHERE a.exchange = 'XKRN' AND b.exchange = 'XHLD' AND a.p <> b.p
"""

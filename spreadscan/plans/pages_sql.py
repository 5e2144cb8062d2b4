"""Reference SQL (DuckDB dialect) for page flattening, loaders, decoders and the
batch equivalents of the streaming jobs, used by the tests."""

from spreadscan.plans.quote_reports_sql import QUOTES_CTE, REVIEWED_SPREADS_SQL

EOD_NUMBERS = ["open", "high", "low", "close", "volume", "adj_high", "adj_low", "adj_close", "adj_open",
               "adj_volume", "split_factor", "dividend"]


def _elements(dataset: str) -> str:
    """Data elements of the usable pages of one dataset, with their array position."""
    return f"""
WITH v AS (
  SELECT * FROM api_responses WHERE dataset = '{dataset}' AND http_status = 200 AND coalesce(json_valid(body), false)
), o AS (
  SELECT * FROM v WHERE json_type(body) = 'OBJECT'
), a AS (
  SELECT *, json_extract(body, '$.data') AS d FROM o WHERE json_type(body, '$.data') = 'ARRAY'
), idx AS (
  SELECT *, unnest(range(CAST(json_array_length(d) AS BIGINT))) AS i FROM a
), el AS (
  SELECT *, CAST(i AS INTEGER) AS position, json_extract(d, '$[' || i || ']') AS x FROM idx
)
"""


def _num(f):
    return f"TRY_CAST(json_extract(x, '$.{f}') AS DOUBLE) AS {f}"


def _txt(f):
    return f"json_extract_string(x, '$.{f}') AS {f}"


_EOD_COLS = ", ".join([_num(f) for f in EOD_NUMBERS] + [_txt(f) for f in ("symbol", "exchange", "date")])

EOD_FLATTEN_SQL = _elements("eod") + f"""
, t AS (SELECT response_id, position, fetched_at, request_id, date_from, date_to, {_EOD_COLS} FROM el)
SELECT open, high, low, close, volume, adj_high, adj_low, adj_close, adj_open, adj_volume, split_factor, dividend,
       symbol, exchange, date, try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts, response_id, position
FROM t
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  AND split_factor IS NOT NULL AND dividend IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
  AND try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
"""

_INTRA_COLS = ", ".join([_txt(f) for f in ("date", "symbol", "exchange")]
                        + [_num(f) for f in ("open", "high", "low", "close", "last", "volume")])

INTRADAY_FLATTEN_SQL = _elements("intraday") + f"""
, t AS (SELECT response_id, position, fetched_at, interval, {_INTRA_COLS} FROM el)
SELECT date, symbol, exchange, open, high, low, close, last, volume,
       try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts, response_id, position
FROM t WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
"""

TICKER_FLATTEN_SQL = _elements("tickers") + """
SELECT json_extract_string(x, '$.name') AS name, json_extract_string(x, '$.symbol') AS symbol,
       TRY_CAST(json_extract(x, '$.has_intraday') AS BOOLEAN) AS has_intraday,
       TRY_CAST(json_extract(x, '$.has_eod') AS BOOLEAN) AS has_eod,
       json_extract_string(x, '$.country') AS country,
       json_extract_string(x, '$.stock_exchange.mic') AS mic,
       json_extract_string(x, '$.stock_exchange.name') AS exchange_name,
       json_extract_string(x, '$.stock_exchange.country_code') AS country_code,
       response_id, position
FROM el
"""

MARKET_DATA_LOADER_SQL = EOD_FLATTEN_SQL.replace(
    "SELECT open, high, low, close, volume, adj_high, adj_low, adj_close, adj_open, adj_volume, split_factor, dividend,\n"
    "       symbol, exchange, date, try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts, response_id, position\nFROM t",
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, symbol, exchange\n"
    "  ORDER BY fetched_at DESC, response_id DESC, position) AS rn FROM t",
).rstrip() + """
) WHERE rn = 1
"""
MARKET_DATA_LOADER_SQL = f"""
SELECT {", ".join(EOD_NUMBERS)}, symbol, exchange, date,
       CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS DATE) AS trade_date, response_id
FROM ({MARKET_DATA_LOADER_SQL})
"""

API_TO_DB_LOADER_SQL = _elements("eod").replace(
    "SELECT * FROM api_responses WHERE dataset = 'eod'",
    "SELECT * FROM api_responses WHERE request_id IN (SELECT request_id FROM load_requests WHERE dataset = 'eod')"
    " AND dataset IS NOT NULL",
) + f"""
, t AS (SELECT response_id, position, fetched_at, request_id, date_from, date_to, {_EOD_COLS} FROM el)
, k AS (
  SELECT *, row_number() OVER (PARTITION BY date, symbol, exchange ORDER BY fetched_at DESC, response_id DESC,
                               position) AS rn
  FROM t
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND split_factor IS NOT NULL AND dividend IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS DATE) BETWEEN TRY_CAST(date_from AS DATE)
                                                                    AND TRY_CAST(date_to AS DATE)
)
SELECT {", ".join(EOD_NUMBERS)}, symbol, exchange, date, request_id FROM k WHERE rn = 1
"""

JSON_DECODE_SQL = """
WITH r AS (
  SELECT DISTINCT topic, slot, msg_offset, msg_ts, TRY(decode(msg_value)) AS v
  FROM feed_messages WHERE starts_with(topic, 'quotes.')
), ok AS (SELECT * FROM r WHERE coalesce(json_valid(v), false)), o AS (SELECT * FROM ok WHERE json_type(v) = 'OBJECT')
SELECT topic, slot, msg_offset, msg_ts, json_extract_string(v, '$.date') AS date,
       json_extract_string(v, '$.symbol') AS symbol, json_extract_string(v, '$.exchange') AS exchange,
       TRY_CAST(json_extract(v, '$.open') AS DOUBLE) AS open, TRY_CAST(json_extract(v, '$.high') AS DOUBLE) AS high,
       TRY_CAST(json_extract(v, '$.low') AS DOUBLE) AS low, TRY_CAST(json_extract(v, '$.close') AS DOUBLE) AS close,
       TRY_CAST(json_extract(v, '$.last') AS DOUBLE) AS last, TRY_CAST(json_extract(v, '$.volume') AS DOUBLE) AS volume
FROM o
"""

ARBITRAGE_MESSAGE_SQL = """
WITH r AS (
  SELECT DISTINCT slot, msg_offset, string_split(decode(msg_value), ',') AS f
  FROM feed_messages WHERE topic = 'arb.results'
), s AS (
  SELECT slot, msg_offset, f, string_split(f[3], '/') AS src, string_split(f[4], '/') AS val FROM r WHERE len(f) = 6
)
SELECT slot, msg_offset, try_strptime(f[1], '%Y-%m-%dT%H:%M:%S%z') AS ts, NULLIF(f[2], '') AS ticker,
       src[1] AS exchange_a, src[2] AS exchange_b, TRY_CAST(val[1] AS DOUBLE) AS price_a,
       TRY_CAST(val[2] AS DOUBLE) AS price_b, TRY_CAST(f[5] AS DOUBLE) AS spread_pct, TRY_CAST(f[6] AS BIGINT) AS batch_id
FROM s
"""

# On-time quotes: broker time at most 30 minutes after the end of the quote's window.
# Streams keep the copy of a message that reached the broker first.
FIRST_SENT_CTE = QUOTES_CTE.replace("ORDER BY slot, msg_offset) AS rn", "ORDER BY msg_ts, slot, msg_offset) AS rn")

_ON_TIME = "msg_ts <= to_timestamp(floor(epoch(ts) / 900) * 900) + INTERVAL 45 MINUTE"

STREAM_ARBITRAGE_SQL = FIRST_SENT_CTE.replace(
    "FROM quotes q JOIN cur c ON q.exchange = c.mic",
    f"FROM (SELECT * FROM quotes WHERE {_ON_TIME}) q JOIN cur c ON q.exchange = c.mic",
) + """
SELECT window_start, symbol, CAST(pa AS DOUBLE) AS price_a, CAST(pb AS DOUBLE) AS price_b,
       CAST(pa - pb AS DOUBLE) AS spread, 100 * CAST(pa - pb AS DOUBLE) / CAST(pb AS DOUBLE) AS spread_pct,
       CASE WHEN pa > pb THEN 'XHLD' WHEN pa < pb THEN 'XKRN' END AS buy_exchange
FROM pair WHERE pa <> pb
"""

STREAM_QUOTES_SQL = FIRST_SENT_CTE + f"""
SELECT topic, slot, msg_offset, symbol, exchange, ts, price, volume FROM quotes
WHERE topic IN ('quotes.XKRN', 'quotes.XQAL', 'quotes.XHLD', 'quotes.XFRN') AND {_ON_TIME}
"""

STREAM_LATE_QUOTES_SQL = QUOTES_CTE + f"""
SELECT topic, CAST(ts AS DATE) AS trade_date, count(*) AS n_late,
       max(CAST(floor((epoch(msg_ts) - epoch(ts)) / 60) AS BIGINT)) AS max_delay_min
FROM quotes WHERE NOT ({_ON_TIME}) GROUP BY 1, 2
"""

STREAM_INTERVAL_BARS_SQL = FIRST_SENT_CTE + f"""
, w AS (SELECT *, to_timestamp(floor(epoch(ts) / 900) * 900) AS ws FROM quotes WHERE {_ON_TIME})
SELECT symbol, exchange, ws AS window_start,
       arg_min(price, (ts, -msg_offset, -price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, msg_offset, price)) AS close,
       sum(coalesce(volume, 0)) AS volume, count(*) AS n_quotes
FROM w GROUP BY 1, 2, 3
"""

STREAM_MULTI_PAIR_ARBITRAGE_SQL = FIRST_SENT_CTE.replace(
    "FROM quotes q JOIN cur c ON q.exchange = c.mic",
    f"FROM (SELECT * FROM quotes WHERE {_ON_TIME}) q JOIN cur c ON q.exchange = c.mic",
) + """
SELECT a.symbol, a.window_start, a.exchange AS exchange_a, b.exchange AS exchange_b,
       CAST(a.price_base AS DOUBLE) AS price_a, CAST(b.price_base AS DOUBLE) AS price_b,
       CAST(a.price_base - b.price_base AS DOUBLE) AS spread,
       100 * CAST(a.price_base - b.price_base AS DOUBLE) / CAST(b.price_base AS DOUBLE) AS spread_pct
FROM win a JOIN win b ON a.symbol = b.symbol AND a.window_start = b.window_start
WHERE a.wrn = 1 AND b.wrn = 1 AND a.exchange < b.exchange AND a.price_base <> b.price_base
"""

EXCHANGE_DICTIONARY_CHECK_SQL = """
WITH d AS (
  SELECT DISTINCT NULLIF(trim(mic), '') AS mic, NULLIF(trim(currency.code), '') AS dict_currency FROM exchanges
  WHERE NULLIF(trim(mic), '') IS NOT NULL
), l AS (
  SELECT DISTINCT NULLIF(trim(mic), '') AS mic, NULLIF(trim(currency), '') AS lookup_currency FROM exchange_currencies
), r AS (
  SELECT DISTINCT NULLIF(trim(currency), '') AS cur FROM fx_rates WHERE rate > 0
), j AS (
  SELECT coalesce(d.mic, l.mic) AS mic, d.dict_currency, l.lookup_currency, d.mic IS NOT NULL AS in_dict,
         l.mic IS NOT NULL AS in_lookup
  FROM d FULL OUTER JOIN l ON d.mic = l.mic
)
SELECT mic, dict_currency, lookup_currency, r.cur IS NOT NULL AS has_rate,
       CASE WHEN NOT in_dict THEN 'missing_in_dictionary' WHEN NOT in_lookup THEN 'missing_in_lookup'
            WHEN dict_currency IS NOT NULL AND lookup_currency IS NOT NULL AND dict_currency <> lookup_currency
              THEN 'currency_differs'
            WHEN lookup_currency IS NULL THEN 'no_currency' WHEN r.cur IS NULL THEN 'no_rate' ELSE 'ok' END AS status
FROM j LEFT JOIN r ON j.lookup_currency = r.cur
"""

_EOD_TABLE = ", ".join(EOD_NUMBERS + ["symbol", "exchange", "date", "loaded_at"])

JDBC_APPEND_SQL = f"SELECT {_EOD_TABLE} FROM eod_bars"
UNION_BATCHES_SQL = JDBC_APPEND_SQL
AVRO_DECODE_SQL = f"SELECT {', '.join(EOD_NUMBERS)}, symbol, exchange, date FROM eod_bars"
TRANSFER_SQL = "SELECT date, symbol, exchange, open, high, low, close, last, volume, loaded_at FROM intraday_bars"

LAKE_WRITE_SQL = f"""
SELECT {_EOD_TABLE}, CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS DATE) AS trade_date FROM eod_bars
WHERE exchange IS NOT NULL AND try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
"""

RAW_JSON_ARCHIVE_SQL = """
SELECT response_id, dataset, fetched_at, http_status, body FROM api_responses WHERE body IS NOT NULL
"""

_INDEX_NUMBERS = ["open", "high", "low", "close", "volume", "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume"]

INDEX_FLATTEN_SQL = _elements("index") + f"""
, t AS (SELECT response_id, position, {", ".join([_txt(f) for f in ("date", "symbol", "exchange")] + [_num(f) for f in _INDEX_NUMBERS])}
        FROM el)
SELECT date, symbol, exchange, {", ".join(_INDEX_NUMBERS)}, try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts,
       response_id, position
FROM t WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
  AND {" AND ".join(f"{f} IS NOT NULL" for f in _INDEX_NUMBERS)}
"""

EXCHANGE_FLATTEN_SQL = _elements("exchanges") + """
SELECT json_extract_string(x, '$.name') AS name, json_extract_string(x, '$.acronym') AS acronym,
       json_extract_string(x, '$.mic') AS mic, json_extract_string(x, '$.country') AS country,
       json_extract_string(x, '$.country_code') AS country_code, json_extract_string(x, '$.city') AS city,
       json_extract_string(x, '$.website') AS website,
       json_extract_string(x, '$.timezone.timezone') AS tz_name, json_extract_string(x, '$.timezone.abbr') AS tz_abbr,
       json_extract_string(x, '$.timezone.abbr_dst') AS tz_abbr_dst,
       json_extract_string(x, '$.currency.code') AS currency_code,
       json_extract_string(x, '$.currency.symbol') AS currency_symbol,
       json_extract_string(x, '$.currency.name') AS currency_name, response_id,
       coalesce(TRY_CAST(json_extract(body, '$.pagination.count') AS BIGINT) <> json_array_length(d), false)
         AS count_mismatch
FROM el
"""

INTRADAY_LAKE_LOAD_SQL = INTRADAY_FLATTEN_SQL.replace(
    "SELECT date, symbol, exchange, open, high, low, close, last, volume,\n"
    "       try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts, response_id, position\nFROM t",
    "SELECT *, try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts,\n"
    "       row_number() OVER (PARTITION BY date, symbol, exchange ORDER BY fetched_at DESC, response_id DESC,\n"
    "                          position) AS rn\nFROM t",
)
INTRADAY_LAKE_LOAD_SQL = f"""
SELECT date, symbol, exchange, open, high, low, close, last, volume, ts, CAST(ts AS DATE) AS trade_date, interval
FROM ({INTRADAY_LAKE_LOAD_SQL}) WHERE rn = 1
"""

INTRADAY_SESSION_CHECK_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, symbol, exchange
                                 ORDER BY loaded_at DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                                          low DESC NULLS LAST, close DESC NULLS LAST, last DESC NULLS LAST,
                                          volume DESC NULLS LAST) AS r
    FROM intraday_bars WHERE last IS NOT NULL) WHERE r = 1
), t AS (
  SELECT symbol, exchange, try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts, open, high, low, volume FROM l
  WHERE try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
), w AS (
  SELECT *, first_value(open) OVER d AS o1, lag(high) OVER d AS ph, lag(low) OVER d AS pl, lag(volume) OVER d AS pv
  FROM t WINDOW d AS (PARTITION BY symbol, exchange, CAST(ts AS DATE) ORDER BY ts)
), r AS (
  SELECT symbol, exchange, ts,
         CASE WHEN open <> o1 THEN 'open' WHEN high < ph THEN 'high' WHEN low > pl THEN 'low'
              WHEN volume < pv THEN 'volume' END AS rule
  FROM w
)
SELECT * FROM r WHERE rule IS NOT NULL
"""

TOPIC_READBACK_SQL = """
WITH r AS (
  SELECT DISTINCT slot, msg_offset, TRY(decode(msg_value)) AS v FROM feed_messages WHERE topic = 'eod.db'
), ok AS (SELECT * FROM r WHERE coalesce(json_valid(v), false)),
o AS (SELECT * FROM ok WHERE json_type(v) = 'OBJECT'),
j AS (
  SELECT slot, msg_offset, """ + ", ".join(
    [f"TRY_CAST(json_extract(v, '$.{f}') AS DOUBLE) AS {f}" for f in EOD_NUMBERS]
    + [f"json_extract_string(v, '$.{f}') AS {f}" for f in ("symbol", "exchange", "date")]) + """
  FROM o
)
SELECT """ + ", ".join(EOD_NUMBERS) + """, symbol, exchange, date, slot, msg_offset FROM j
UNION ALL
SELECT """ + ", ".join(["NULL"] * 15) + """, slot, msg_offset FROM r
WHERE NOT coalesce(json_valid(v), false) OR slot IN (SELECT slot FROM ok WHERE json_type(v) <> 'OBJECT' AND false)
"""

STREAM_QUOTE_ARCHIVE_SQL = QUOTES_CTE + """
SELECT topic, slot, msg_offset, msg_ts, symbol, exchange, ts, price, volume, CAST(ts AS DATE) AS trade_date
FROM quotes
"""

EXCHANGE_CURRENCY_CSV_SQL = """
SELECT DISTINCT NULLIF(trim(mic), '') AS mic, NULLIF(trim(country), '') AS country,
       NULLIF(trim(currency), '') AS currency
FROM exchange_currencies
"""

FX_RATE_CSV_SQL = """
SELECT DISTINCT NULLIF(trim(currency), '') AS currency, CAST(rate AS DECIMAL(18,6)) AS rate FROM fx_rates
"""

# The positional result records of the arbitrage stream, without the batch id.
STREAM_RESULT_RECORDS_SQL = """
WITH s AS (""" + STREAM_ARBITRAGE_SQL + """
)
SELECT strftime(window_start, '%Y-%m-%dT%H:%M:%S') || '+0000' AS date, symbol AS ticker,
       'XKRN/XHLD' AS price_diff_srcs,
       CAST(CAST(price_a AS DECIMAL(38,6)) AS VARCHAR) || '/' || CAST(CAST(price_b AS DECIMAL(38,6)) AS VARCHAR)
         AS price_diff_vals,
       CAST(CAST(spread_pct AS DECIMAL(38,6)) AS VARCHAR) AS price_diff_prc
FROM s
"""

LOAD_RECONCILE_SQL = """
WITH s AS (""" + """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, symbol, exchange
                                 ORDER BY loaded_at DESC NULLS LAST, volume DESC NULLS LAST,
                                          close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                                          low DESC NULLS LAST) AS r
    FROM eod_bars WHERE date IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL) WHERE r = 1
), a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, symbol, exchange
                                 ORDER BY fetched_at DESC, response_id DESC, position) AS r2
    FROM (""" + EOD_FLATTEN_SQL.replace(
    "SELECT open, high, low, close, volume, adj_high, adj_low, adj_close, adj_open, adj_volume, split_factor, dividend,\n"
    "       symbol, exchange, date, try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts, response_id, position\nFROM t",
    "SELECT * FROM t") + """)) WHERE r2 = 1
)
SELECT coalesce(s.date, a.date) AS date, coalesce(s.symbol, a.symbol) AS symbol,
       coalesce(s.exchange, a.exchange) AS exchange,
       CASE WHEN a.date IS NULL THEN 'only_stored' WHEN s.date IS NULL THEN 'only_api'
            WHEN s.open IS DISTINCT FROM a.open OR s.high IS DISTINCT FROM a.high OR s.low IS DISTINCT FROM a.low
              OR s.close IS DISTINCT FROM a.close OR s.volume IS DISTINCT FROM a.volume THEN 'changed'
            ELSE 'same' END AS status,
       s.close AS stored_close, a.close AS api_close
FROM s FULL OUTER JOIN a ON s.date = a.date AND s.symbol = a.symbol AND s.exchange = a.exchange
"""

DICTIONARY_REFRESH_SQL = """
WITH f0 AS (""" + TICKER_FLATTEN_SQL.replace(
    "       response_id, position\nFROM el", "       response_id, position, fetched_at\nFROM el") + """
), f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, mic ORDER BY fetched_at DESC, response_id DESC,
                                 name DESC NULLS LAST, has_intraday DESC NULLS LAST, has_eod DESC NULLS LAST,
                                 country DESC NULLS LAST) AS r
    FROM f0 WHERE symbol IS NOT NULL AND mic IS NOT NULL) WHERE r = 1
), s AS (
  SELECT * FROM (
    SELECT symbol, stock_exchange.mic AS mic, name, has_intraday, has_eod, country,
           row_number() OVER (PARTITION BY symbol, stock_exchange.mic
                              ORDER BY name DESC NULLS LAST, has_intraday DESC NULLS LAST,
                                       has_eod DESC NULLS LAST, country DESC NULLS LAST) AS r
    FROM tickers WHERE symbol IS NOT NULL AND stock_exchange.mic IS NOT NULL) WHERE r = 1
)
SELECT symbol, mic, name, has_intraday, has_eod, country, 'fetched' AS source FROM f
UNION ALL
SELECT symbol, mic, name, has_intraday, has_eod, country, 'stored' AS source FROM s
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.symbol = s.symbol AND f.mic = s.mic)
"""

# Episodes and alerts of the arbitrage stream: on-time quotes only.
STREAM_SPREAD_ALERTS_SQL = FIRST_SENT_CTE.replace(
    "FROM quotes q JOIN cur c ON q.exchange = c.mic",
    f"FROM (SELECT * FROM quotes WHERE {_ON_TIME}) q JOIN cur c ON q.exchange = c.mic",
) + """
, nz AS (
  SELECT symbol, window_start, CAST(sign(pa - pb) AS INTEGER) AS sign,
         abs(100 * CAST(pa - pb AS DOUBLE) / CAST(pb AS DOUBLE)) AS abs_pct,
         CAST(epoch(window_start) / 900 AS BIGINT) AS idx
  FROM pair WHERE pa <> pb
), runs AS (
  SELECT *, idx - row_number() OVER (PARTITION BY symbol, sign ORDER BY idx) AS run FROM nz
), ep AS (
  SELECT symbol, min(window_start) AS episode_start, max(window_start) + INTERVAL 15 MINUTE AS episode_end,
         count(*) AS n_windows, sign, max(abs_pct) AS max_abs_pct
  FROM runs GROUP BY symbol, sign, run
)
SELECT *, CASE WHEN sign > 0 THEN 'XHLD' ELSE 'XKRN' END AS buy_exchange FROM ep
WHERE n_windows >= 2 AND max_abs_pct >= 0.1
"""

ARBITRAGE_REVIEW_SQL = """
WITH live AS (""" + STREAM_ARBITRAGE_SQL + """), later AS (""" + REVIEWED_SPREADS_SQL + """)
SELECT symbol, window_start, round(l.spread_pct, 6) AS live_pct, round(r.pct, 6) AS review_pct,
       CASE WHEN r.pct IS NULL THEN 'vanished' WHEN l.spread_pct IS NULL THEN 'missed'
            WHEN sign(l.spread_pct) = sign(r.pct) THEN 'confirmed' ELSE 'reversed' END AS outcome
FROM live l FULL JOIN later r USING (symbol, window_start)
"""

FEED_REPLAY_SQL = """
WITH bars AS (
  SELECT * FROM intraday_bars
  QUALIFY row_number() OVER (PARTITION BY date, symbol, exchange ORDER BY loaded_at DESC NULLS LAST, last DESC NULLS LAST) = 1
), currencies AS (
  SELECT trim(mic) AS mic, min(trim(currency)) AS currency FROM exchange_currencies WHERE trim(currency) <> ''
  GROUP BY 1 HAVING count(DISTINCT trim(currency)) = 1
), rates AS (
  SELECT trim(currency) AS currency, min(rate) AS rate FROM fx_rates WHERE rate IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT rate) = 1 AND min(rate) > 0
), priced AS (
  SELECT symbol, exchange, try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts,
         CAST(last AS DECIMAL(18, 6)) * CAST(rate AS DECIMAL(18, 6)) AS price
  FROM bars JOIN currencies ON exchange = mic JOIN rates USING (currency) WHERE last > 0
), latest AS (
  SELECT symbol, exchange, time_bucket(INTERVAL 15 MINUTES, ts) AS window_start, price FROM priced WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, window_start ORDER BY ts DESC, price DESC) = 1
)
SELECT a.window_start, a.symbol, a.exchange AS exchange_a, b.exchange AS exchange_b, CAST(a.price AS DOUBLE) AS price_a,
       CAST(b.price AS DOUBLE) AS price_b, 100 * CAST(a.price - b.price AS DOUBLE) / CAST(b.price AS DOUBLE) AS spread_pct
FROM latest a JOIN latest b ON a.symbol = b.symbol AND a.window_start = b.window_start AND a.exchange < b.exchange
WHERE a.price <> b.price
"""

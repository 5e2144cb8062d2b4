"""Reference SQL (DuckDB dialect) for the gap reports, used by the tests."""

from spreadscan.plans.quote_reports_sql import QUOTES_CTE

GAP_CLOSING_SQL = QUOTES_CTE + """
, pairs AS (
  SELECT a.symbol, a.window_start AS t, a.exchange AS exchange_a, b.exchange AS exchange_b, a.price_base AS pa, b.price_base AS pb
  FROM win a JOIN win b ON a.symbol = b.symbol AND a.window_start = b.window_start AND a.exchange < b.exchange
  WHERE a.wrn = 1 AND b.wrn = 1
), gaps AS (
  SELECT p.*, n.pa AS na, n.pb AS nb, CASE WHEN p.pa > p.pb THEN 1 ELSE -1 END AS s
  FROM pairs p JOIN pairs n ON n.symbol = p.symbol AND n.exchange_a = p.exchange_a AND n.exchange_b = p.exchange_b
    AND n.t = p.t + INTERVAL 15 MINUTE
  WHERE p.pa <> p.pb
)
SELECT symbol, exchange_a, exchange_b, count(*) AS n_gaps, count(*) FILTER (s * (na - nb) <= 0) AS n_closed,
       count(*) FILTER (s * (na - nb) > 0 AND s * (na - nb) < s * (pa - pb)) AS n_narrowed,
       CAST(sum(s * (pa - na)) AS DOUBLE) AS move_a, CAST(sum(s * (nb - pb)) AS DOUBLE) AS move_b
FROM gaps GROUP BY ALL
"""

IMPLIED_FX_RATES_SQL = QUOTES_CTE + """
, latest AS (
  SELECT symbol, exchange, to_timestamp(floor(epoch(ts) / 900) * 900) AS w, arg_max(price, (ts, price)) AS price
  FROM quotes GROUP BY ALL
), rated AS (
  SELECT symbol, w, CAST(timezone('UTC', w) AS DATE) AS trade_date, c.currency, price,
         (SELECT arg_max(CAST(h.rate AS DOUBLE), h.rate_date) FROM fx_rate_history h
          WHERE trim(h.currency) = c.currency AND h.rate > 0 AND h.rate_date <= CAST(timezone('UTC', w) AS DATE)) AS rate
  FROM latest JOIN cur c ON c.mic = exchange WHERE c.currency IS NOT NULL
), figures AS (
  SELECT a.currency, a.trade_date, count(*) AS n_comparisons, median(b.price * b.rate / a.price) AS implied_rate, max(a.rate) AS stored_rate
  FROM rated a JOIN rated b ON a.symbol = b.symbol AND a.w = b.w AND a.currency <> b.currency AND b.rate IS NOT NULL
  GROUP BY ALL
)
SELECT *, 100 * (implied_rate - stored_rate) / stored_rate AS deviation_pct FROM figures
"""

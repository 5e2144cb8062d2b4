"""Reference SQL (DuckDB dialect) for the jobs on the bar lake, used by the tests."""

_NUMBERS = ["open", "high", "low", "close", "volume", "adj_high", "adj_low", "adj_close", "adj_open", "adj_volume",
            "split_factor", "dividend"]
_RANK = ", ".join(f"{c} DESC NULLS LAST" for c in _NUMBERS)
_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER v" for c in _NUMBERS)

LAKE_CHANGE_FEED_SQL = f"""
WITH complete AS (
  SELECT * FROM eod_bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND split_factor IS NOT NULL AND dividend IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
), version AS (
  SELECT * FROM complete
  QUALIFY row_number() OVER (PARTITION BY date, symbol, exchange, loaded_at ORDER BY {_RANK}) = 1
), judged AS (
  SELECT *, CASE WHEN lag(1) OVER v IS NULL THEN 'new' WHEN NOT ({_SAME}) THEN 'corrected' END AS change
  FROM version WINDOW v AS (PARTITION BY date, symbol, exchange ORDER BY loaded_at)
)
SELECT 'eod.' || exchange AS topic, * FROM judged WHERE change IS NOT NULL
"""

LAKE_COMPACTION_SQL = """
WITH stored AS (
  SELECT DISTINCT * FROM intraday_bars WHERE try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
), judged AS (
  SELECT *, max(loaded_at) FILTER (loaded_at < TIMESTAMPTZ '2024-03-22 00:00:00+00')
              OVER (PARTITION BY date, symbol, exchange) AS newest_old
  FROM stored
)
SELECT * EXCLUDE (newest_old) FROM judged
WHERE loaded_at >= TIMESTAMPTZ '2024-03-22 00:00:00+00' OR loaded_at = newest_old
"""

PERIOD_FIGURES_SQL = """
WITH bar AS (
  SELECT *, try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AS ts FROM intraday_bars
  QUALIFY row_number() OVER (PARTITION BY date, symbol, exchange ORDER BY loaded_at DESC, open DESC NULLS LAST,
    high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, last DESC NULLS LAST, volume DESC NULLS LAST) = 1
), dated AS (
  SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM bar WHERE ts IS NOT NULL
), volumes AS (
  SELECT symbol, exchange, day, arg_max(volume, (ts, volume)) AS volume FROM dated WHERE volume IS NOT NULL GROUP BY ALL
), periods AS (
  SELECT unnest(['day', 'week', 'month']) AS period
), figures AS (
  SELECT symbol, exchange, period, CAST(date_trunc(period, day) AS DATE) AS period_start, count(DISTINCT day) AS n_days,
         max(high) AS max_price, min(low) AS min_price, max(high) - min(low) AS price_range, avg(last) AS avg_price
  FROM dated CROSS JOIN periods GROUP BY ALL
), totals AS (
  SELECT symbol, exchange, period, CAST(date_trunc(period, day) AS DATE) AS period_start, sum(volume) AS total_volume
  FROM volumes CROSS JOIN periods GROUP BY ALL
)
SELECT * FROM figures LEFT JOIN totals USING (symbol, exchange, period, period_start)
"""

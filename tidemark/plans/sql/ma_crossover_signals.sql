WITH {market_base},
means AS (
  SELECT request_id, ticker, date, order_size,
    CASE WHEN count(close) OVER (PARTITION BY request_id, ticker ORDER BY date ROWS BETWEEN short_window - 1 PRECEDING AND CURRENT ROW) = short_window
         THEN avg(close) OVER (PARTITION BY request_id, ticker ORDER BY date ROWS BETWEEN short_window - 1 PRECEDING AND CURRENT ROW) END AS s,
    CASE WHEN count(close) OVER (PARTITION BY request_id, ticker ORDER BY date ROWS BETWEEN long_window - 1 PRECEDING AND CURRENT ROW) = long_window
         THEN avg(close) OVER (PARTITION BY request_id, ticker ORDER BY date ROWS BETWEEN long_window - 1 PRECEDING AND CURRENT ROW) END AS l
  FROM leg_bars WHERE strategy = 'ma_crossover'
),
sides AS (
  SELECT request_id, ticker, date, order_size,
         CASE WHEN abs(s - l) <= 1e-12 * greatest(abs(s), abs(l)) THEN NULL
              WHEN s > l THEN 'BUY' WHEN s < l THEN 'SELL' END AS side
  FROM means WHERE s IS NOT NULL AND l IS NOT NULL
),
changes AS (
  SELECT *, lag(side) OVER (PARTITION BY request_id, ticker ORDER BY date) AS prev
  FROM sides WHERE side IS NOT NULL
)
SELECT request_id, ticker, date, side AS action, CASE WHEN side = 'BUY' THEN order_size ELSE 0.0 END AS quantity
FROM changes WHERE prev IS NULL OR prev <> side

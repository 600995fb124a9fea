WITH {market_base},
m AS (
  SELECT request_id, ticker, date, order_size, threshold,
         close / lag(close, CAST(lookback AS INTEGER)) OVER (PARTITION BY request_id, ticker ORDER BY date) - 1 AS mom
  FROM leg_bars WHERE strategy = 'momentum'
)
SELECT request_id, ticker, date, CASE WHEN mom > threshold THEN 'BUY' ELSE 'SELL' END AS action,
       CASE WHEN mom > threshold THEN order_size ELSE 0.0 END AS quantity
FROM m WHERE mom > threshold OR mom < -threshold

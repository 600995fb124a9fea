WITH {market_base},
ch AS (
  SELECT request_id, ticker, date, order_size, close,
    CASE WHEN count(high) OVER wp = lookback THEN max(high) OVER wp END AS hi,
    CASE WHEN count(low) OVER wp = lookback THEN min(low) OVER wp END AS lo
  FROM leg_bars WHERE strategy = 'breakout'
  WINDOW wp AS (PARTITION BY request_id, ticker ORDER BY date ROWS BETWEEN lookback PRECEDING AND 1 PRECEDING)
),
lab AS (
  SELECT *, CASE WHEN close > hi THEN 'BUY' WHEN close < lo THEN 'SELL' ELSE 'HOLD' END AS action FROM ch
)
SELECT request_id, ticker, date, action, CASE WHEN action = 'BUY' THEN order_size ELSE 0.0 END AS quantity FROM lab

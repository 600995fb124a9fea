WITH {market_base},
z AS (
  SELECT request_id, ticker, date, order_size, threshold, close,
    CASE WHEN count(close) OVER wl = lookback THEN avg(close) OVER wl END AS mu,
    CASE WHEN count(close) OVER wl = lookback THEN stddev_samp(close) OVER wl END AS sd
  FROM leg_bars WHERE strategy = 'mean_reversion'
  WINDOW wl AS (PARTITION BY request_id, ticker ORDER BY date ROWS BETWEEN lookback - 1 PRECEDING AND CURRENT ROW)
),
lab AS (
  SELECT *, CASE WHEN sd IS NULL OR sd = 0 THEN 'HOLD'
                 WHEN (close - mu) / sd < -threshold THEN 'BUY'
                 WHEN (close - mu) / sd > threshold THEN 'SELL' ELSE 'HOLD' END AS action
  FROM z
)
SELECT request_id, ticker, date, action, CASE WHEN action = 'BUY' THEN order_size ELSE 0.0 END AS quantity FROM lab

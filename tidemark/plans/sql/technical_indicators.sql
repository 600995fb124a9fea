WITH {market_base},
w AS (
  SELECT ticker, date, close,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
    CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS sma_30,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS std_20,
    CASE WHEN count(high) OVER p20 = 20 THEN max(high) OVER p20 END AS channel_high_20,
    CASE WHEN count(low) OVER p20 = 20 THEN min(low) OVER p20 END AS channel_low_20,
    close / lag(close, 20) OVER (PARTITION BY ticker ORDER BY date) - 1 AS momentum_20
  FROM clean
  WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         p20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT ticker, date, close, sma_20, sma_30, std_20,
       CASE WHEN std_20 <> 0 THEN (close - sma_20) / std_20 END AS zscore_20,
       channel_high_20, channel_low_20, momentum_20
FROM w

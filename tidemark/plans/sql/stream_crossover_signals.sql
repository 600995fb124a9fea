WITH {market_base},
means AS (
  SELECT ticker, date,
    CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS s,
    CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30
         THEN avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS l
  FROM clean
),
sides AS (
  SELECT ticker, date,
         CASE WHEN abs(s - l) <= 1e-12 * greatest(abs(s), abs(l)) THEN NULL
              WHEN s > l THEN 'BUY' WHEN s < l THEN 'SELL' END AS side
  FROM means WHERE s IS NOT NULL AND l IS NOT NULL
),
changes AS (
  SELECT *, lag(side) OVER (PARTITION BY ticker ORDER BY date) AS prev
  FROM sides WHERE side IS NOT NULL
)
SELECT ticker, date, side AS action, CASE WHEN side = 'BUY' THEN CAST(10000.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS quantity
FROM changes WHERE prev IS NULL OR prev <> side

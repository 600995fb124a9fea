-- Shared definitions of the market reference statements: clean bars,
-- universes, calendars, as-of closes and resolved requests.
raw_bars AS (
  SELECT *, nullif(replace(upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')), '.', '-'), '') AS sym
  FROM bars
),
classified AS (
  SELECT *,
    CASE WHEN sym IS NULL THEN 'missing_ticker'
         WHEN date IS NULL THEN 'missing_date'
         WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
              OR (isnan(open) OR CAST(open AS VARCHAR) IN ('nan', '-nan')) OR (isnan(high) OR CAST(high AS VARCHAR) IN ('nan', '-nan')) OR (isnan(low) OR CAST(low AS VARCHAR) IN ('nan', '-nan')) OR (isnan(close) OR CAST(close AS VARCHAR) IN ('nan', '-nan')) OR (isnan(volume) OR CAST(volume AS VARCHAR) IN ('nan', '-nan')) THEN 'missing_field'
         WHEN NOT close > 0 THEN 'non_positive_close' END AS invalid
  FROM raw_bars
),
ranked_bars AS (
  SELECT *, CASE WHEN invalid IS NULL THEN row_number() OVER (
      PARTITION BY sym, date, invalid IS NULL
      ORDER BY loaded_at DESC, close DESC, open DESC, high DESC, low DESC, volume DESC, feed DESC, ticker DESC) END AS rn
  FROM classified
),
clean AS (
  SELECT sym AS ticker, date, open, high, low, close, volume, feed, loaded_at
  FROM ranked_bars WHERE invalid IS NULL AND rn = 1
),
member_rows AS (
  SELECT DISTINCT portfolio_id,
         nullif(replace(upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')), '.', '-'), '') AS ticker
  FROM portfolios
),
first_dates AS (SELECT ticker, min(date) AS first_date FROM clean GROUP BY ticker),
members AS (
  SELECT m.portfolio_id, m.ticker, f.first_date IS NOT NULL AS has_bars, f.first_date,
         CAST(CASE WHEN f.first_date IS NOT NULL THEN row_number() OVER (
             PARTITION BY m.portfolio_id, f.first_date IS NOT NULL ORDER BY f.first_date, m.ticker) END AS INTEGER) AS ticker_rank
  FROM member_rows m LEFT JOIN first_dates f USING (ticker)
  WHERE m.ticker IS NOT NULL
),
univ AS (SELECT portfolio_id, ticker, first_date, ticker_rank FROM members WHERE has_bars),
calendar AS (SELECT DISTINCT u.portfolio_id, c.date FROM univ u JOIN clean c USING (ticker)),
asof_px AS (
  SELECT g.portfolio_id, g.date, g.ticker,
         last_value(c.close IGNORE NULLS) OVER (
             PARTITION BY g.portfolio_id, g.ticker ORDER BY g.date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
         c.close IS NULL AS filled
  FROM (SELECT cal.portfolio_id, cal.date, u.ticker FROM calendar cal JOIN univ u USING (portfolio_id)) g
  LEFT JOIN clean c ON c.ticker = g.ticker AND c.date = g.date
),
req AS (
  SELECT *, lower(regexp_replace(strategy, '^\s+|\s+$', '', 'g')) AS strat FROM backtest_requests
),
res0 AS (
  SELECT request_id, portfolio_id, strat AS strategy,
    CASE WHEN strat = 'ma_crossover' THEN coalesce(short_window, 20) END AS short_window,
    CASE WHEN strat = 'ma_crossover' THEN coalesce(long_window, 30) END AS long_window,
    CASE WHEN strat IN ('momentum', 'mean_reversion', 'breakout') THEN coalesce(lookback, 20) END AS lookback,
    CASE WHEN strat = 'momentum' THEN coalesce(threshold, 0.05)
         WHEN strat = 'mean_reversion' THEN coalesce(threshold, 2.0) END AS threshold,
    CASE WHEN strat = 'ma_crossover' THEN coalesce(order_size, 10000.0)
         WHEN strat IN ('momentum', 'mean_reversion', 'breakout') THEN coalesce(order_size, 1000.0) END AS order_size,
    CASE WHEN strat IN ('ma_crossover', 'momentum', 'mean_reversion', 'breakout') THEN coalesce(position_cap, 0.5) END AS position_cap,
    CASE WHEN strat IN ('ma_crossover', 'momentum', 'mean_reversion', 'breakout') THEN coalesce(initial_cash, 10000.0) END AS initial_cash
  FROM req
),
resolved AS (
  SELECT request_id, portfolio_id, strategy,
    CASE WHEN strategy NOT IN ('ma_crossover', 'momentum', 'mean_reversion', 'breakout') THEN 'unknown_strategy'
         WHEN (strategy = 'ma_crossover' AND (short_window NOT BETWEEN 1 AND 50 OR long_window NOT BETWEEN 2 AND 100))
           OR (strategy <> 'ma_crossover' AND lookback NOT BETWEEN 5 AND 100)
           OR coalesce(threshold, 1) <= 0 OR order_size <= 0 OR initial_cash <= 0
           OR position_cap <= 0 OR position_cap > 1 THEN 'invalid_parameters'
         ELSE 'ok' END AS status,
    CAST(short_window AS BIGINT) AS short_window, CAST(long_window AS BIGINT) AS long_window,
    CAST(lookback AS BIGINT) AS lookback, CAST(threshold AS DOUBLE) AS threshold,
    CAST(order_size AS DOUBLE) AS order_size, CAST(position_cap AS DOUBLE) AS position_cap,
    CAST(initial_cash AS DOUBLE) AS initial_cash
  FROM res0
),
legs AS (
  SELECT r.*, u.ticker, u.ticker_rank
  FROM resolved r JOIN univ u USING (portfolio_id)
  WHERE r.status = 'ok'
),
leg_bars AS (
  SELECT l.request_id, l.strategy, l.short_window, l.long_window, l.lookback, l.threshold, l.order_size,
         l.ticker, l.ticker_rank, c.date, c.close, c.high, c.low
  FROM legs l JOIN clean c USING (ticker)
)

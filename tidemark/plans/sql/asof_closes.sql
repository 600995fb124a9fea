WITH {market_base}
SELECT portfolio_id, date, ticker, close, filled FROM asof_px

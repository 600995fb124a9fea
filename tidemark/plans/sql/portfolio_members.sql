WITH {market_base}
SELECT portfolio_id, ticker, has_bars, first_date, ticker_rank FROM members

WITH {market_base}
SELECT portfolio_id, date FROM calendar

WITH {market_base}
SELECT * FROM resolved

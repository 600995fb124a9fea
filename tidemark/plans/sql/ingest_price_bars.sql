WITH {market_base}
SELECT ticker, date, open, high, low, close, volume, feed, loaded_at FROM clean

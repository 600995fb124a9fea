WITH {market_base}
SELECT ticker, date, open, high, low, close, volume FROM clean
WHERE date >= DATE '2025-01-01' - INTERVAL 1825 DAY AND date < DATE '2025-01-01'

WITH {market_base}
SELECT ticker AS raw_ticker, sym AS ticker, date, loaded_at, coalesce(invalid, 'superseded') AS reason
FROM ranked_bars WHERE invalid IS NOT NULL OR rn > 1

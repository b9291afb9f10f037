SELECT DISTINCT symbol FROM served_bars_1m WHERE symbol IS NOT NULL ORDER BY symbol

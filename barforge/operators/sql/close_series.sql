SELECT CAST(window_start AS TIMESTAMP) AS time, close AS value
FROM served_bars_1m
WHERE symbol = (SELECT min(symbol) FROM served_bars_1m)
ORDER BY time

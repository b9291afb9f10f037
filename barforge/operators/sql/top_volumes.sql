WITH b AS (SELECT *, CAST(CAST(window_start AS TIMESTAMP) AS DATE) AS day FROM served_bars_1m)
SELECT symbol, CAST(sum(volume_sum) AS BIGINT) AS total_volume
FROM b
WHERE day = (SELECT max(day) FROM b)
GROUP BY symbol
ORDER BY total_volume DESC NULLS LAST, symbol
LIMIT 10

SELECT CAST(max(CAST(window_start AS TIMESTAMP)) AS DATE) AS day FROM served_bars_1m

SELECT * FROM served_bars_1m
WHERE CAST(CAST(window_start AS TIMESTAMP) AS DATE) =
      (SELECT CAST(max(CAST(window_start AS TIMESTAMP)) AS DATE) FROM served_bars_1m)

WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY symbol, window_start, window_label
             ORDER BY CAST(ingest_ts AS TIMESTAMP) DESC NULLS LAST, count DESC NULLS LAST,
                      volume_sum DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST) AS r
    FROM served_bars_1m)
  WHERE r = 1)
SELECT symbol, CAST(CAST(window_start AS TIMESTAMP) AS DATE) AS day,
       arg_min(open, CAST(window_start AS TIMESTAMP)) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, CAST(window_start AS TIMESTAMP)) AS close,
       CAST(sum(volume_sum) AS BIGINT) AS volume_sum, CAST(sum(count) AS BIGINT) AS count,
       count(*) AS bars
FROM d GROUP BY 1, 2

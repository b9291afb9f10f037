SELECT symbol, window_start, window_end, window_label, open, high, low, close, volume_sum, count,
       source, first_event_time_ms, last_event_time_ms, ingest_ts
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY symbol, window_start, window_label
           ORDER BY CAST(ingest_ts AS TIMESTAMP) DESC NULLS LAST, count DESC NULLS LAST,
                    volume_sum DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST) AS r
  FROM served_bars_1m)
WHERE r = 1

SELECT symbol,
       CAST(window_start AS TIMESTAMP) AS window_start,
       CAST(window_end AS TIMESTAMP) AS window_end,
       window_label, open, high, low, close, volume_sum, count, source,
       first_event_time_ms, last_event_time_ms,
       CAST(ingest_ts AS TIMESTAMP) AS ingest_ts
FROM served_bars_1m

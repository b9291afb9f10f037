WITH once AS (SELECT DISTINCT ON (seq) * FROM topic_records WHERE topic = 'eod-agg-1m')
SELECT value->>'$.symbol' AS symbol, value->>'$.window_start' AS window_start,
       value->>'$.window_end' AS window_end, value->>'$.window_label' AS window_label,
       CAST(value->>'$.open' AS DOUBLE) AS open, CAST(value->>'$.high' AS DOUBLE) AS high,
       CAST(value->>'$.low' AS DOUBLE) AS low, CAST(value->>'$.close' AS DOUBLE) AS close,
       CAST(value->>'$.volume_sum' AS BIGINT) AS volume_sum, CAST(value->>'$.count' AS BIGINT) AS count,
       value->>'$.source' AS source,
       CAST(value->>'$.first_event_time_ms' AS BIGINT) AS first_event_time_ms,
       CAST(value->>'$.last_event_time_ms' AS BIGINT) AS last_event_time_ms,
       value->>'$.ingest_ts' AS ingest_ts, seq
FROM once
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.symbol') = 'VARCHAR' AND json_type(value, '$.window_start') = 'VARCHAR'

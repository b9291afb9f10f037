WITH b AS (
  SELECT *, CAST(window_start AS TIMESTAMP) AS ws, CAST(ingest_ts AS TIMESTAMP) AS ing,
         CAST(CAST(window_start AS TIMESTAMP) AS DATE) AS day
  FROM served_bars_1m),
d AS (SELECT * FROM b WHERE day = (SELECT max(day) FROM b)),
f AS (SELECT symbol, open AS day_open,
             row_number() OVER (PARTITION BY symbol ORDER BY ws, ing DESC, open) AS r FROM d),
l AS (SELECT symbol, close AS day_close,
             row_number() OVER (PARTITION BY symbol ORDER BY ws DESC, ing DESC, close) AS r FROM d)
SELECT f.symbol,
       CASE WHEN day_open = 0 THEN NULL
            ELSE round_even((day_close - day_open) / day_open * 100 * 100, 0) / 100 END AS pct_change
FROM f JOIN l ON f.symbol = l.symbol AND f.r = 1 AND l.r = 1
ORDER BY pct_change DESC NULLS LAST, f.symbol
LIMIT 10

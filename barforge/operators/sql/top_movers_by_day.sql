WITH b AS (
  SELECT *, CAST(window_start AS TIMESTAMP) AS ws, CAST(ingest_ts AS TIMESTAMP) AS ing,
         CAST(CAST(window_start AS TIMESTAMP) AS DATE) AS day
  FROM served_bars_1m),
f AS (SELECT day, symbol, open AS day_open,
             row_number() OVER (PARTITION BY day, symbol ORDER BY ws, ing DESC, open) AS r FROM b),
l AS (SELECT day, symbol, close AS day_close,
             row_number() OVER (PARTITION BY day, symbol ORDER BY ws DESC, ing DESC, close) AS r FROM b),
per AS (
  SELECT f.day, f.symbol,
         CASE WHEN day_open = 0 THEN NULL
              ELSE round_even((day_close - day_open) / day_open * 100 * 100, 0) / 100 END AS pct_change
  FROM f JOIN l ON f.day = l.day AND f.symbol = l.symbol AND f.r = 1 AND l.r = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY pct_change DESC NULLS LAST, symbol) AS rank
  FROM per)
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, pct_change FROM ranked WHERE rank <= 10

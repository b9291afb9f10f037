WITH per AS (
  SELECT CAST(CAST(window_start AS TIMESTAMP) AS DATE) AS day, symbol,
         CAST(sum(volume_sum) AS BIGINT) AS total_volume
  FROM served_bars_1m GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_volume DESC NULLS LAST, symbol) AS rank
  FROM per)
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, total_volume FROM ranked WHERE rank <= 10

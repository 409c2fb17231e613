-- 1 when the close h rows ahead is strictly higher, else 0 (never NULL).
WITH b AS (
  SELECT Ticker, Date, CASE WHEN isfinite(Close) THEN Close END AS x
  FROM stored_bars
), f AS (
  SELECT Ticker, Date, x,
         last_value(x IGNORE NULLS) OVER (PARTITION BY Ticker ORDER BY Date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fx
  FROM b
)
SELECT Ticker, Date,
       coalesce(CAST(lead(x, 1) OVER w > x AS INTEGER), 0) AS target_1d,
       coalesce(CAST(lead(x, 5) OVER w > x AS INTEGER), 0) AS target_5d,
       coalesce(CAST(lead(x, 21) OVER w > x AS INTEGER), 0) AS target_21d
FROM f
WINDOW w AS (PARTITION BY Ticker ORDER BY Date)

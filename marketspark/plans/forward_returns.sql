-- Simple return from today's close to the close 1, 5 and 21 rows ahead.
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
       CASE WHEN x <> 0 THEN lead(x, 1) OVER w / x - 1 END AS evolution_1d,
       CASE WHEN x <> 0 THEN lead(x, 5) OVER w / x - 1 END AS evolution_5d,
       CASE WHEN x <> 0 THEN lead(x, 21) OVER w / x - 1 END AS evolution_21d
FROM f
WINDOW w AS (PARTITION BY Ticker ORDER BY Date)

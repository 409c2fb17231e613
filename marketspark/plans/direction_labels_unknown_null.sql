-- Direction labels, NULL where the future row or either close is missing.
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
       CAST(lead(x, 1) OVER w > x AS INTEGER) AS target_1d,
       CAST(lead(x, 5) OVER w > x AS INTEGER) AS target_5d,
       CAST(lead(x, 21) OVER w > x AS INTEGER) AS target_21d
FROM f
WINDOW w AS (PARTITION BY Ticker ORDER BY Date)

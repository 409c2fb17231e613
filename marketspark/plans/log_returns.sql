-- Log return of the unfilled close; NULL for gaps and non-positive ratios.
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
       CASE WHEN lag(x) OVER w <> 0 AND x / lag(x) OVER w > 0
            THEN ln(x / lag(x) OVER w) END AS log_return
FROM f
WINDOW w AS (PARTITION BY Ticker ORDER BY Date)

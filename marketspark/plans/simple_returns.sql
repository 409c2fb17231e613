-- Simple returns of the carried-forward close over 1, 5 and 21 rows.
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
       CASE WHEN lag(fx, 1) OVER w <> 0 THEN fx / lag(fx, 1) OVER w - 1 END AS "return",
       CASE WHEN lag(fx, 5) OVER w <> 0 THEN fx / lag(fx, 5) OVER w - 1 END AS return_5d,
       CASE WHEN lag(fx, 21) OVER w <> 0 THEN fx / lag(fx, 21) OVER w - 1 END AS return_21d
FROM f
WINDOW w AS (PARTITION BY Ticker ORDER BY Date)

-- Running product of (1 + return), NULL where the return is NULL.
WITH b AS (
  SELECT Ticker, Date, CASE WHEN isfinite(Close) THEN Close END AS x
  FROM stored_bars
), f AS (
  SELECT Ticker, Date, x,
         last_value(x IGNORE NULLS) OVER (PARTITION BY Ticker ORDER BY Date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fx
  FROM b
), r AS (
  SELECT Ticker, Date, x,
         CASE WHEN lag(fx) OVER w <> 0 THEN fx / lag(fx) OVER w - 1 END AS r
  FROM f
  WINDOW w AS (PARTITION BY Ticker ORDER BY Date)
)
SELECT Ticker, Date,
       CASE WHEN r IS NOT NULL THEN product(1 + r) OVER (PARTITION BY Ticker ORDER BY Date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_return
FROM r

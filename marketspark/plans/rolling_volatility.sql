-- Trailing 10- and 30-row sample standard deviation of simple returns.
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
       CASE WHEN count(r) OVER w10 = 10 THEN stddev_samp(r) OVER w10 END AS volatility_10d,
       CASE WHEN count(r) OVER w30 = 30 THEN stddev_samp(r) OVER w30 END AS volatility_30d
FROM r
WINDOW w10 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)

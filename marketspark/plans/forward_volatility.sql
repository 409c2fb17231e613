-- Sample standard deviation of the next 5 and 21 simple returns.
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
       CASE WHEN count(r) OVER n5 = 5 AND row_number() OVER w >= 5
            THEN stddev_samp(r) OVER n5 END AS target_volatility_5d,
       CASE WHEN count(r) OVER n21 = 21 AND row_number() OVER w >= 21
            THEN stddev_samp(r) OVER n21 END AS target_volatility_21d
FROM r
WINDOW w AS (PARTITION BY Ticker ORDER BY Date),
       n5 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING),
       n21 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 1 FOLLOWING AND 21 FOLLOWING)

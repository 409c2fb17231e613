-- 20-row mean plus and minus two sample standard deviations of the close.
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
       CASE WHEN count(x) OVER w = 20 THEN avg(x) OVER w + 2 * stddev_samp(x) OVER w END
           AS bollinger_upper,
       CASE WHEN count(x) OVER w = 20 THEN avg(x) OVER w - 2 * stddev_samp(x) OVER w END
           AS bollinger_lower
FROM f
WINDOW w AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)

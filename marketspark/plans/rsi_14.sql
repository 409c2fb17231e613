-- 14-row RSI from simple means of gains and losses.
WITH b AS (
  SELECT Ticker, Date, CASE WHEN isfinite(Close) THEN Close END AS x
  FROM stored_bars
), f AS (
  SELECT Ticker, Date, x,
         last_value(x IGNORE NULLS) OVER (PARTITION BY Ticker ORDER BY Date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fx
  FROM b
), d AS (
  SELECT Ticker, Date, x - lag(x) OVER (PARTITION BY Ticker ORDER BY Date) AS d FROM f
), gl AS (
  SELECT Ticker, Date, d,
         CASE WHEN d IS NOT NULL THEN greatest(d, 0) END AS g,
         CASE WHEN d IS NOT NULL THEN greatest(-d, 0) END AS l
  FROM d
), m AS (
  SELECT Ticker, Date,
         CASE WHEN count(d) OVER w = 14 THEN avg(g) OVER w END AS gain,
         CASE WHEN count(d) OVER w = 14 THEN avg(l) OVER w END AS loss
  FROM gl
  WINDOW w AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT Ticker, Date,
       CASE WHEN gain + loss <> 0 THEN 100 * gain / (gain + loss) END AS rsi
FROM m

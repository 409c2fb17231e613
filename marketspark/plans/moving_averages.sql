-- Trailing 20-, 50- and 200-row means of the close, NULL unless the frame is full.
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
       CASE WHEN count(x) OVER w20 = 20 THEN avg(x) OVER w20 END AS sma_20,
       CASE WHEN count(x) OVER w50 = 50 THEN avg(x) OVER w50 END AS sma_50,
       CASE WHEN count(x) OVER w200 = 200 THEN avg(x) OVER w200 END AS sma_200
FROM f
WINDOW w20 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)

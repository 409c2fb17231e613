-- Weight-normalised EWMA of spans 20 and 50 as ratios of running sums
-- (q = 1 - 2 / (span + 1); exact while q^-i stays finite, i.e. for series of a
-- few thousand rows).
WITH b AS (
  SELECT Ticker, Date, CASE WHEN isfinite(Close) THEN Close END AS x
  FROM stored_bars
), f AS (
  SELECT Ticker, Date, x,
         last_value(x IGNORE NULLS) OVER (PARTITION BY Ticker ORDER BY Date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fx
  FROM b
), i AS (
  SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY Date) - 1 AS i FROM f
)
SELECT Ticker, Date,
       CASE WHEN sum(CASE WHEN x IS NOT NULL THEN pow(0.9047619047619048, -i) ELSE 0 END) OVER c > 0
            THEN sum(coalesce(x, 0) * pow(0.9047619047619048, -i)) OVER c
                 / sum(CASE WHEN x IS NOT NULL THEN pow(0.9047619047619048, -i) ELSE 0 END) OVER c END AS ema_20,
       CASE WHEN sum(CASE WHEN x IS NOT NULL THEN pow(0.9607843137254902, -i) ELSE 0 END) OVER c > 0
            THEN sum(coalesce(x, 0) * pow(0.9607843137254902, -i)) OVER c
                 / sum(CASE WHEN x IS NOT NULL THEN pow(0.9607843137254902, -i) ELSE 0 END) OVER c END AS ema_50
FROM i
WINDOW c AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

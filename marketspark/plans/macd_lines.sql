-- MACD = EWMA(12) - EWMA(26) of the close; signal = EWMA(9) of MACD, as ratios
-- of running sums (q = 1 - 2 / (span + 1)).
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
), e AS (
  SELECT Ticker, Date, i,
         CASE WHEN sum(CASE WHEN x IS NOT NULL THEN pow(0.8461538461538461, -i) ELSE 0 END) OVER c > 0
            THEN sum(coalesce(x, 0) * pow(0.8461538461538461, -i)) OVER c
                 / sum(CASE WHEN x IS NOT NULL THEN pow(0.8461538461538461, -i) ELSE 0 END) OVER c END AS e12,
         CASE WHEN sum(CASE WHEN x IS NOT NULL THEN pow(0.9259259259259259, -i) ELSE 0 END) OVER c > 0
            THEN sum(coalesce(x, 0) * pow(0.9259259259259259, -i)) OVER c
                 / sum(CASE WHEN x IS NOT NULL THEN pow(0.9259259259259259, -i) ELSE 0 END) OVER c END AS e26
  FROM i
  WINDOW c AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), m AS (
  SELECT Ticker, Date, i, e12 - e26 AS macd FROM e
)
SELECT Ticker, Date, macd,
       CASE WHEN sum(CASE WHEN macd IS NOT NULL THEN pow(0.8, -i) ELSE 0 END) OVER c > 0
            THEN sum(coalesce(macd, 0) * pow(0.8, -i)) OVER c
                 / sum(CASE WHEN macd IS NOT NULL THEN pow(0.8, -i) ELSE 0 END) OVER c END AS macd_signal
FROM m
WINDOW c AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

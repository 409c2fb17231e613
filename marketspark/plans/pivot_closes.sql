-- Daily mean finite close of each market series on the union calendar.
WITH b AS (
  SELECT Ticker, Date, CASE WHEN isfinite(Close) THEN Close END AS x
  FROM stored_bars
), cal AS (
  SELECT Date,
         avg(CASE WHEN Ticker = 'SP500' THEN x END) AS SP500,
         avg(CASE WHEN Ticker = 'NASDAQ' THEN x END) AS NASDAQ,
         avg(CASE WHEN Ticker = 'DOW' THEN x END) AS DOW,
         avg(CASE WHEN Ticker = 'CAC40' THEN x END) AS CAC40,
         avg(CASE WHEN Ticker = 'NIKKEI' THEN x END) AS NIKKEI,
         avg(CASE WHEN Ticker = 'EUROSTOXX' THEN x END) AS EUROSTOXX,
         avg(CASE WHEN Ticker = 'VIX' THEN x END) AS VIX,
         avg(CASE WHEN Ticker = 'GOLD' THEN x END) AS GOLD,
         avg(CASE WHEN Ticker = 'OIL' THEN x END) AS OIL,
         avg(CASE WHEN Ticker = 'US10Y' THEN x END) AS US10Y,
         avg(CASE WHEN Ticker = 'DOLLAR' THEN x END) AS DOLLAR
  FROM b WHERE x IS NOT NULL GROUP BY Date
)
SELECT Date, SP500, NASDAQ, DOW, CAC40, NIKKEI, EUROSTOXX, VIX, GOLD, OIL, US10Y, DOLLAR FROM cal

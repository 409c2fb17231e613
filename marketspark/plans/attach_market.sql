-- Every stored bar with the cross-market features of its date.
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
), filled AS (
  SELECT Date,
         last_value(SP500 IGNORE NULLS) OVER c AS SP500,
         last_value(NASDAQ IGNORE NULLS) OVER c AS NASDAQ,
         last_value(DOW IGNORE NULLS) OVER c AS DOW,
         last_value(CAC40 IGNORE NULLS) OVER c AS CAC40,
         last_value(NIKKEI IGNORE NULLS) OVER c AS NIKKEI,
         last_value(EUROSTOXX IGNORE NULLS) OVER c AS EUROSTOXX,
         last_value(VIX IGNORE NULLS) OVER c AS VIX,
         last_value(GOLD IGNORE NULLS) OVER c AS GOLD,
         last_value(OIL IGNORE NULLS) OVER c AS OIL,
         last_value(US10Y IGNORE NULLS) OVER c AS US10Y,
         last_value(DOLLAR IGNORE NULLS) OVER c AS DOLLAR
  FROM cal
  WINDOW c AS (ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), cm AS (
  SELECT Date,
       CASE WHEN count(CASE WHEN SP500 IS NOT NULL AND VIX IS NOT NULL THEN 1 END) OVER w60 = 60
             AND stddev_samp(SP500) OVER w60 * stddev_samp(VIX) OVER w60 <> 0
            THEN covar_samp(SP500, VIX) OVER w60
                 / (stddev_samp(SP500) OVER w60 * stddev_samp(VIX) OVER w60) END AS sp500_vix_corr,
       CASE WHEN count(CASE WHEN SP500 IS NOT NULL AND GOLD IS NOT NULL THEN 1 END) OVER w60 = 60
             AND stddev_samp(SP500) OVER w60 * stddev_samp(GOLD) OVER w60 <> 0
            THEN covar_samp(SP500, GOLD) OVER w60
                 / (stddev_samp(SP500) OVER w60 * stddev_samp(GOLD) OVER w60) END AS sp500_gold_corr,
       CASE WHEN count(CASE WHEN SP500 IS NOT NULL AND OIL IS NOT NULL THEN 1 END) OVER w60 = 60
             AND stddev_samp(SP500) OVER w60 * stddev_samp(OIL) OVER w60 <> 0
            THEN covar_samp(SP500, OIL) OVER w60
                 / (stddev_samp(SP500) OVER w60 * stddev_samp(OIL) OVER w60) END AS sp500_oil_corr,
       GOLD - DOLLAR AS gold_dollar_spread,
       CASE WHEN OIL <> 0 THEN GOLD / OIL END AS gold_oil_ratio,
       coalesce(CAST(VIX > 30 AS INTEGER), 0) AS vix_high,
       CASE WHEN lag(US10Y) OVER w <> 0 THEN US10Y / lag(US10Y) OVER w - 1 END AS us10y_change
  FROM filled
  WINDOW w AS (ORDER BY Date),
         w60 AS (ORDER BY Date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT s.Ticker, s.Date, cm.sp500_vix_corr, cm.sp500_gold_corr, cm.sp500_oil_corr,
       cm.gold_dollar_spread, cm.gold_oil_ratio, cm.vix_high, cm.us10y_change
FROM stored_bars s LEFT JOIN cm ON s.Date = cm.Date

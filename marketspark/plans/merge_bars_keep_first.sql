-- Keep-first merge: stored row, then landed bars in replay order.
WITH d AS (
  SELECT DISTINCT * FROM bar_feed
), p AS (
  SELECT source_file, symbol, Date AS raw_date,
         CASE WHEN regexp_matches(substr(Date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(substr(Date, 1, 10) AS DATE) END AS day,
         CASE WHEN isfinite(Close) THEN Close END AS Close,
         CASE WHEN isfinite(High) THEN High END AS High,
         CASE WHEN isfinite(Low) THEN Low END AS Low,
         CASE WHEN isfinite(Open) THEN Open END AS Open,
         Volume, delivered_at
  FROM d
), t AS (
  SELECT i.ticker AS Ticker, p.*
  FROM p JOIN instruments i ON p.symbol = i.symbol
  WHERE p.day IS NOT NULL
), c AS (
  SELECT Ticker, Date, Close, High, Low, Open, Volume, 0 AS src,
         NULL::TIMESTAMPTZ AS delivered_at, NULL::VARCHAR AS source_file
  FROM stored_bars
  UNION ALL
  SELECT Ticker, day, Close, High, Low, Open, Volume, 1, delivered_at, source_file FROM t
), r AS (
  SELECT *, row_number() OVER (PARTITION BY Ticker, Date
                               ORDER BY src, delivered_at, source_file) AS rn
  FROM c
)
SELECT Date, Close, High, Low, Open, Volume, Ticker FROM r WHERE rn = 1

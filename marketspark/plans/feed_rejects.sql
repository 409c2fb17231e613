-- Distinct landed rows that a refresh does not load, with the reason.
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
), a AS (
  SELECT t.* FROM t
  WHERE t.day >= DATE '2000-01-01'
    AND t.day > coalesce((SELECT max(s.Date) FROM stored_bars s WHERE s.Ticker = t.Ticker),
                         DATE '0001-01-01')
    AND NOT EXISTS (
      SELECT 1 FROM t e
      WHERE e.Ticker = t.Ticker AND e.day >= t.day
        AND (e.delivered_at < t.delivered_at
             OR (e.delivered_at = t.delivered_at AND e.source_file < t.source_file)))
)
SELECT source_file, symbol, raw_date AS Date,
       CASE WHEN day IS NULL THEN 'header'
            WHEN symbol NOT IN (SELECT symbol FROM instruments WHERE symbol IS NOT NULL)
                THEN 'unregistered'
            ELSE 'not_new' END AS reason
FROM p
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.source_file = p.source_file AND a.raw_date = p.raw_date)

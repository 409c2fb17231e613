-- Per delivered symbol: attempts by status, the latest attempt, the latest ok time.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY delivered_at DESC, delivery_id DESC) AS rn
  FROM deliveries
), c AS (
  SELECT symbol,
         CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok_attempts,
         CAST(count(*) FILTER (WHERE status = 'empty') AS BIGINT) AS empty_attempts,
         CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS error_attempts,
         max(delivered_at) FILTER (WHERE status = 'ok') AS last_ok_at
  FROM deliveries GROUP BY symbol
)
SELECT c.symbol, i.ticker AS Ticker, ok_attempts, empty_attempts, error_attempts,
       r.status AS last_status, r.delivered_at AS last_at, r.message AS last_message, last_ok_at
FROM c JOIN r ON r.symbol = c.symbol AND r.rn = 1
LEFT JOIN instruments i ON i.symbol = c.symbol

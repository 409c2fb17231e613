WITH f AS (
    SELECT i.ticker AS Ticker, try_cast(left(b.Date, 10) AS DATE) AS d, b.Close, b.delivered_at, b.source_file
    FROM bar_feed b JOIN instruments i USING (symbol)
    WHERE regexp_full_match(left(b.Date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(left(b.Date, 10) AS DATE) IS NOT NULL
),
latest AS (
    SELECT Ticker, d, arg_max(Close, (delivered_at, source_file, Close)) AS latest_close, count(DISTINCT source_file) AS files
    FROM f WHERE isfinite(Close) GROUP BY ALL
),
held AS (SELECT Ticker, Date, CASE WHEN isfinite(Close) THEN Close END AS stored_close FROM stored_bars)
SELECT h.Ticker, h.Date, stored_close, latest_close, latest_close / nullif(stored_close, 0) - 1 AS change, files
FROM held h JOIN latest l ON h.Ticker = l.Ticker AND h.Date = l.d
WHERE stored_close IS DISTINCT FROM latest_close

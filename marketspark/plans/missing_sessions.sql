WITH f AS (
    SELECT i.ticker AS Ticker, try_cast(left(b.Date, 10) AS DATE) AS d, b.Close, b.delivered_at, b.source_file
    FROM bar_feed b JOIN instruments i USING (symbol)
    WHERE regexp_full_match(left(b.Date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(left(b.Date, 10) AS DATE) IS NOT NULL
),
held AS (SELECT DISTINCT s.Ticker, s.Date, i.calendar FROM stored_bars s JOIN instruments i ON i.ticker = s.Ticker),
sessions AS (
    SELECT calendar, Date, row_number() OVER (PARTITION BY calendar ORDER BY Date) AS n
    FROM (SELECT DISTINCT calendar, Date FROM held)
),
spans AS (SELECT Ticker, calendar, min(Date) AS a, max(Date) AS b FROM held GROUP BY ALL),
missing AS (
    SELECT p.Ticker, s.Date, s.n - row_number() OVER (PARTITION BY p.Ticker ORDER BY s.n) AS run
    FROM spans p JOIN sessions s ON s.calendar = p.calendar AND s.Date BETWEEN p.a AND p.b
    ANTI JOIN held h ON h.Ticker = p.Ticker AND h.Date = s.Date
)
SELECT m.Ticker, min(m.Date) AS first_missing, max(m.Date) AS last_missing, count(*) AS sessions, count(k.d) AS in_feed
FROM missing m LEFT JOIN (SELECT DISTINCT Ticker, d FROM f) k ON k.Ticker = m.Ticker AND k.d = m.Date
GROUP BY m.Ticker, run

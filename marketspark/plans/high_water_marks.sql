-- Last stored date and the next calendar day, per stored ticker.
SELECT Ticker, max(Date) AS last_date, CAST(max(Date) + INTERVAL 1 DAY AS DATE) AS resume_date
FROM stored_bars GROUP BY Ticker

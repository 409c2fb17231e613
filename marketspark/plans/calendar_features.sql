-- Weekday (Monday 0), month and quarter of each stored bar.
SELECT Ticker, Date,
       CAST(isodow(Date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(Date) AS INTEGER) AS month,
       CAST(quarter(Date) AS INTEGER) AS quarter
FROM stored_bars

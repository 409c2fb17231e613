-- The exported and re-read CSV equals the stored bars.
SELECT Date, Close, High, Low, Open, Volume, Ticker FROM stored_bars

WITH v AS (
    SELECT Ticker, Date, Volume,
           CASE WHEN count(Volume) OVER w = 20 THEN avg(Volume) OVER w END AS volume_sma_20
    FROM stored_bars
    WINDOW w AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT Ticker, Date, volume_sma_20, Volume / nullif(volume_sma_20, 0) AS volume_ratio
FROM v

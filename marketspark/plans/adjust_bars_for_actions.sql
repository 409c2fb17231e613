WITH b AS (
    SELECT Ticker, Date, CASE WHEN isfinite(Close) THEN Close END AS c, CASE WHEN isfinite(High) THEN High END AS h,
           CASE WHEN isfinite(Low) THEN Low END AS l, CASE WHEN isfinite(Open) THEN Open END AS o
    FROM stored_bars
),
a AS (
    SELECT x.ticker, x.ex_date, CASE WHEN x.kind = 'split' THEN 1 / nullif(x.ratio, 0) ELSE 1 - x.amount / nullif(p.c, 0) END AS f
    FROM corporate_actions x ASOF LEFT JOIN (SELECT * FROM b WHERE c IS NOT NULL) p ON p.Ticker = x.ticker AND x.ex_date > p.Date
    WHERE x.ex_date <= (SELECT max(Date) FROM b WHERE b.Ticker = x.ticker)
),
k AS (
    SELECT b.*, coalesce((SELECT product(f) FROM a WHERE a.ticker = b.Ticker AND a.ex_date > b.Date AND isfinite(f) AND f > 0), 1) AS factor
    FROM b
),
v AS (
    SELECT *, last_value(c * factor IGNORE NULLS) OVER (PARTITION BY Ticker ORDER BY Date ROWS UNBOUNDED PRECEDING) AS filled FROM k
)
SELECT Ticker, Date, c * factor AS Close, h * factor AS High, l * factor AS Low, o * factor AS Open, factor,
       filled / nullif(lag(filled) OVER (PARTITION BY Ticker ORDER BY Date), 0) - 1 AS return
FROM v

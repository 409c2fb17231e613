WITH clean AS (
  SELECT Ticker, Date, CASE WHEN isfinite(Close) THEN Close END AS x FROM stored_bars
), filled AS (
  SELECT *, last_value(x IGNORE NULLS) OVER (PARTITION BY Ticker ORDER BY Date) AS f,
    CASE WHEN count(x) OVER fast = 50 THEN avg(x) OVER fast END AS sma_50,
    CASE WHEN count(x) OVER slow = 200 THEN avg(x) OVER slow END AS sma_200
  FROM clean
  WINDOW fast AS (PARTITION BY Ticker ORDER BY Date ROWS 49 PRECEDING),
    slow AS (PARTITION BY Ticker ORDER BY Date ROWS 199 PRECEDING)
), moves AS (
  SELECT *, 1 + coalesce(f / nullif(lag(f) OVER own, 0) - 1, 0) AS move,
    coalesce(lag(sma_50 - sma_200 > 1e-9 * abs(sma_200)) OVER own, false) AS held
  FROM filled WINDOW own AS (PARTITION BY Ticker ORDER BY Date)
), equity AS (
  SELECT *, held AND NOT coalesce(lag(held) OVER own, false) AS entry,
    product(CASE WHEN held THEN move ELSE 1 END) OVER own AS equity, product(move) OVER own AS hold_equity
  FROM moves WINDOW own AS (PARTITION BY Ticker ORDER BY Date)
), peaks AS (
  SELECT *, greatest(1, max(equity) OVER (PARTITION BY Ticker ORDER BY Date)) AS peak FROM equity
)
SELECT Ticker, count(*) AS rows, count(*) FILTER (held) AS rows_held, count(*) FILTER (entry) AS entries,
  arg_max(equity, Date) AS growth, arg_max(hold_equity, Date) AS hold_growth, max(1 - equity / peak) AS max_drawdown
FROM peaks GROUP BY Ticker

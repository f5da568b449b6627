WITH instants AS (
    SELECT DISTINCT trade_dt, symbol, event_tm,
           sign(sum(trade_pr) OVER fast * count(*) OVER slow - sum(trade_pr) OVER slow * count(*) OVER fast) AS side,
           avg(trade_pr) OVER fast AS fast_avg, avg(trade_pr) OVER slow AS slow_avg
    FROM ${priced_trades}
    WINDOW fast AS (PARTITION BY trade_dt, symbol ORDER BY event_tm RANGE INTERVAL 5 MINUTES PRECEDING),
           slow AS (PARTITION BY trade_dt, symbol ORDER BY event_tm RANGE INTERVAL 30 MINUTES PRECEDING)
)
SELECT trade_dt, symbol, event_tm, CASE WHEN side > 0 THEN 'up' ELSE 'down' END AS direction, fast_avg, slow_avg
FROM instants
WHERE side <> 0
QUALIFY side <> lag(side) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm)

WITH marked AS (
    SELECT *, event_tm > lag(event_tm) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm) + INTERVAL 5 MINUTES
              AS after_pause
    FROM ${priced_trades}
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm) AS burst FROM marked
)
SELECT trade_dt, symbol, min(event_tm) AS first_tm, max(event_tm) AS last_tm, count(*) AS trade_count,
       min(trade_pr) AS low_pr, max(trade_pr) AS high_pr
FROM numbered
GROUP BY trade_dt, symbol, burst

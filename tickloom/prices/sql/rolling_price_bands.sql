SELECT *, count(*) OVER w AS window_trades, min(trade_pr) OVER w AS low_pr, max(trade_pr) OVER w AS high_pr,
       CASE WHEN window_trades > 1 AND low_pr = high_pr THEN 0 ELSE stddev_samp(trade_pr) OVER w END AS stddev_pr
FROM ${priced_trades}
WINDOW w AS (PARTITION BY trade_dt, symbol ORDER BY event_tm RANGE INTERVAL 30 MINUTES PRECEDING)

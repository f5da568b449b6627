-- The trades in the caller's relation `used` with their 30-minute mean, rounded to ten places in whole numbers.
SELECT * EXCLUDE (units),
       CAST(CAST(sign(units) * ((abs(units) * 20000 + window_trades) // (2 * window_trades)) AS DECIMAL(22, 0))
            * 0.0000000001 AS DECIMAL(22, 10)) AS mov_avg_pr
FROM (
    SELECT *, CAST(sum(trade_pr) OVER w * 1000000 AS HUGEINT) AS units, count(*) OVER w AS window_trades
    FROM used
    WINDOW w AS (PARTITION BY trade_dt, symbol ORDER BY event_tm RANGE INTERVAL 30 MINUTES PRECEDING)
)

-- The log return of each symbol's median price from one traded half-hour of a session to the next.
SELECT symbol, (trade_dt, block) AS period,
       ln(price / lag(price) OVER (PARTITION BY trade_dt, symbol ORDER BY block)) AS log_return
FROM (
    SELECT trade_dt, symbol, time_bucket(INTERVAL 30 MINUTES, event_tm) AS block,
           median(CAST(CAST(trade_pr AS DECIMAL(30, 6)) * 1000000 AS BIGINT)) AS price
    FROM ${priced_trades}
    GROUP BY ALL
)
QUALIFY log_return IS NOT NULL

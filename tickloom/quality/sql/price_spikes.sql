SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, count(*) OVER w AS window_trades,
       CAST((CAST(quantile_disc(trade_pr, 0.5) OVER w AS DECIMAL(24, 6)) - quantile_disc(-trade_pr, 0.5) OVER w) * 0.5
            AS DECIMAL(19, 7)) AS median_pr
FROM ${priced_trades}
WINDOW w AS (PARTITION BY trade_dt, symbol ORDER BY event_tm RANGE INTERVAL 30 MINUTES PRECEDING)
QUALIFY window_trades >= 5 AND abs(trade_pr - median_pr) * 10 > median_pr

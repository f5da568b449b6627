SELECT c.trade_dt, c.symbol, c.close_tm AS last_trade_tm,
       last(trade_pr ORDER BY event_tm, event_seq_nb, trade_pr) AS last_trade_pr,
       c.window_trades, c.close_pr AS mov_avg_pr, count(*) AS trade_count
FROM ${session_close} c
JOIN trades t ON t.trade_dt = c.trade_dt AND t.symbol IS NOT DISTINCT FROM c.symbol
GROUP BY ALL

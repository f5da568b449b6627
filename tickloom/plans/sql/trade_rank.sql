SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
       rank() OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm DESC) AS time_rank
FROM trades

SELECT * FROM ticks
WHERE rec_type IN ('T', 'Q')
QUALIFY arrival_tm = max(arrival_tm) OVER (PARTITION BY trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb)

SELECT trade_dt, * EXCLUDE (trade_dt) FROM trades
QUALIFY arrival_tm = max(arrival_tm) OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb)

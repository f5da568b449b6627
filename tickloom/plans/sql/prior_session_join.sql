SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_pr, q.ask_pr,
       c.trade_dt AS prior_trade_dt, c.close_pr
FROM quotes q
ASOF LEFT JOIN ${session_close} c ON q.symbol = c.symbol AND q.trade_dt > c.trade_dt

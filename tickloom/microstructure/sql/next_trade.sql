SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_pr, q.ask_pr,
       CASE WHEN t.event_tm <= q.event_tm + INTERVAL 30 MINUTES THEN t.trade_pr END AS next_trade_pr,
       CASE WHEN next_trade_pr IS NOT NULL THEN epoch_us(t.event_tm) - epoch_us(q.event_tm) END AS wait_us
FROM quotes q
ASOF LEFT JOIN (
    FROM trades
    QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb, trade_pr) = 1
) t ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange = t.exchange AND q.event_tm < t.event_tm

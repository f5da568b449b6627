-- The quotes enriched from the trades in the caller's relation `used`.
SELECT q.trade_dt, q.event_tm, q.symbol, q.exchange, q.event_seq_nb, q.bid_pr, q.bid_size, q.ask_pr, q.ask_size,
       t.trade_pr AS last_trade_pr, t.mov_avg_pr AS last_mov_avg_pr,
       q.bid_pr - c.close_pr AS bid_pr_mv, q.ask_pr - c.close_pr AS ask_pr_mv
FROM quotes q
ASOF LEFT JOIN (
    FROM ${averages_of_used}
    QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, event_tm ORDER BY event_seq_nb DESC, trade_pr DESC) = 1
) t ON q.trade_dt = t.trade_dt AND q.symbol IS NOT DISTINCT FROM t.symbol AND q.event_tm >= t.event_tm
ASOF LEFT JOIN ${closes_of_used} c ON q.symbol = c.symbol AND q.trade_dt > c.trade_dt

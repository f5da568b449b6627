SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_pr, q.ask_pr,
       t.event_tm AS last_trade_tm, t.exchange AS last_trade_exchange, t.trade_pr AS last_trade_pr,
       epoch_us(q.event_tm) - epoch_us(t.event_tm) AS age_us
FROM quotes q
ASOF LEFT JOIN (
    FROM trades
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, event_tm ORDER BY event_seq_nb DESC, trade_pr DESC, exchange DESC NULLS LAST) = 1
) t ON q.trade_dt = t.trade_dt AND q.symbol IS NOT DISTINCT FROM t.symbol AND q.event_tm >= t.event_tm

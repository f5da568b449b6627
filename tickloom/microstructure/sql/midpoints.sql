-- The midpoint that each quoted instant of a symbol leaves, on whichever exchange.
SELECT trade_dt, symbol, event_tm, mid_pr
FROM ${two_sided_quotes}
QUALIFY row_number() OVER (
    PARTITION BY trade_dt, symbol, event_tm ORDER BY event_seq_nb DESC, bid_pr DESC, ask_pr DESC) = 1

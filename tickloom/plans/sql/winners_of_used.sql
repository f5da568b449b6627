-- The winning version of each tick in the caller's relation `used`.
SELECT * FROM used
QUALIFY row_number() OVER (
    PARTITION BY trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb
    ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
             ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) = 1

WITH delivered AS (
    FROM ticks
    WHERE rec_type IN ('T', 'Q') AND arrival_tm IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm
        ORDER BY trade_pr DESC NULLS LAST, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
                 ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) = 1
), changed AS (
    FROM delivered
    QUALIFY (trade_pr, bid_pr, bid_size, ask_pr, ask_size) IS DISTINCT FROM
        lag((trade_pr, bid_pr, bid_size, ask_pr, ask_size))
        OVER (PARTITION BY trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb ORDER BY arrival_tm)
)
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb,
       CAST(row_number() OVER w AS INTEGER) AS version_nb, arrival_tm AS valid_from,
       lead(arrival_tm) OVER w AS valid_to, trade_pr, bid_pr, bid_size, ask_pr, ask_size
FROM changed
WINDOW w AS (PARTITION BY trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb ORDER BY arrival_tm)

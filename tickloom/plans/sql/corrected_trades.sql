-- The stored trades, with each tick that a complete staged trade corrects reduced to its winning version.
FROM (
    SELECT *, false AS is_correction FROM trades
    UNION ALL BY NAME
    SELECT * EXCLUDE (bid_pr, bid_size, ask_pr, ask_size), true AS is_correction
    FROM ticks
    WHERE rec_type = 'T' AND trade_dt IS NOT NULL AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL
      AND arrival_tm IS NOT NULL AND trade_pr IS NOT NULL
)
WINDOW tick AS (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb)
QUALIFY NOT bool_or(is_correction) OVER tick OR row_number() OVER (tick ORDER BY arrival_tm DESC, trade_pr DESC) = 1

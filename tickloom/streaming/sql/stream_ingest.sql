-- One tick per line with its source; a rejected line is an empty row of type B.
WITH judged AS ${judged_lines}
SELECT source, trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       trade_pr, bid_pr, bid_size, ask_pr, ask_size
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT source, 'B' AS rec_type FROM judged WHERE reject_reason IS NOT NULL

SELECT *, count(trade_pr) OVER w AS trades_so_far,
       (max({'tm': event_tm, 'seq': event_seq_nb, 'price': trade_pr}) FILTER (rec_type = 'T') OVER w).price
           AS last_trade_pr
FROM ${quote_trade_union}
WINDOW w AS (PARTITION BY trade_dt, symbol ORDER BY event_tm)

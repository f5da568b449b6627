SELECT trade_dt, symbol, trades_so_far, min(event_tm) AS first_tm, max(event_tm) AS last_tm,
       first(trade_pr ORDER BY event_tm, rec_type DESC, event_seq_nb DESC, trade_pr DESC) AS opening_trade_pr,
       count(*) FILTER (rec_type = 'Q') AS quote_count
FROM ${quote_trade_tape}
GROUP BY trade_dt, symbol, trades_so_far

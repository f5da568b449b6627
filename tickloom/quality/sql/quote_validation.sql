SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_pr, bid_size, ask_pr, ask_size,
       concat_ws(',',
           CASE WHEN symbol IS NULL OR exchange IS NULL OR symbol SIMILAR TO ' *' OR exchange SIMILAR TO ' *' THEN 'no_identity' END,
           CASE WHEN least(bid_pr, ask_pr) <= 0 THEN 'bad_price' END,
           CASE WHEN least(bid_size, ask_size) <= 0 THEN 'bad_size' END,
           CASE WHEN least(bid_pr, ask_pr) > 0 AND bid_pr > ask_pr THEN 'crossed' END,
           CASE WHEN least(bid_pr, ask_pr) > 0 AND bid_pr = ask_pr THEN 'locked' END) AS faults
FROM quotes
WHERE faults <> ''

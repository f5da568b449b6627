-- The trades of a known symbol at a positive price.
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr
FROM trades
WHERE symbol IS NOT NULL AND trade_pr > 0

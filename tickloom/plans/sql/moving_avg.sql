WITH used AS (FROM trades)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, mov_avg_pr FROM ${averages_of_used}

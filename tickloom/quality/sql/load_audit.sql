SELECT trade_dt, rec_type, count(*) AS row_count,
       count(DISTINCT (symbol, exchange, event_tm, event_seq_nb)) AS key_count,
       row_count - key_count AS superseded_count, max(arrival_tm) AS newest_arrival_tm
FROM ticks
GROUP BY trade_dt, rec_type

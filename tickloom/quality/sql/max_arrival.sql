SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb,
       min(arrival_tm) AS first_arrival_tm, max(arrival_tm) AS last_arrival_tm, count(*) AS deliveries
FROM ticks
WHERE rec_type IN ('T', 'Q')
GROUP BY ALL

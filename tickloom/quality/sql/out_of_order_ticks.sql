SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       max(event_tm) OVER w AS newest_seen_tm, epoch_us(newest_seen_tm) - epoch_us(event_tm) AS behind_us
FROM ticks
WHERE rec_type IN ('T', 'Q') AND event_tm IS NOT NULL AND arrival_tm IS NOT NULL
WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY arrival_tm
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY event_tm < newest_seen_tm

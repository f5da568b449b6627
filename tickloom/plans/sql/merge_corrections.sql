WITH stored AS (
    SELECT trade_dt, * EXCLUDE (trade_dt) FROM trades UNION ALL BY NAME SELECT * FROM quotes
), everything AS (
    SELECT * FROM stored
    UNION ALL BY NAME SELECT * EXCLUDE (bid_pr, bid_size, ask_pr, ask_size) FROM ticks WHERE rec_type = 'T'
    UNION ALL BY NAME SELECT * EXCLUDE (trade_pr) FROM ticks WHERE rec_type = 'Q'
), earlier AS (WITH used AS (FROM stored) FROM ${winners_of_used}),
   merged AS (WITH used AS (FROM everything) FROM ${winners_of_used})
SELECT m.*, CASE WHEN e.rec_type IS NULL THEN 'inserted' WHEN e IS NOT DISTINCT FROM m THEN 'kept' ELSE 'updated' END
       AS action
FROM merged m
LEFT JOIN earlier e
  ON (m.trade_dt, m.rec_type, m.symbol, m.exchange, m.event_tm, m.event_seq_nb)
     IS NOT DISTINCT FROM (e.trade_dt, e.rec_type, e.symbol, e.exchange, e.event_tm, e.event_seq_nb)

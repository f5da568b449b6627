WITH parsed AS (FROM ${stream_ingest} WHERE rec_type <> 'B'),
     latest AS (
         FROM (WITH used AS (FROM parsed WHERE source = 'csv') FROM ${winners_of_used})
         UNION ALL
         FROM (WITH used AS (FROM parsed WHERE source = 'json') FROM ${winners_of_used})
     )
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb,
       CASE WHEN count(*) = 1 THEN min(source) || '_only'
            WHEN count(DISTINCT (trade_pr, bid_pr, bid_size, ask_pr, ask_size)) = 1 THEN 'equal'
            ELSE 'different' END AS outcome,
       max(arrival_tm) FILTER (source = 'csv') AS csv_arrival_tm,
       max(arrival_tm) FILTER (source = 'json') AS json_arrival_tm
FROM latest
GROUP BY trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb

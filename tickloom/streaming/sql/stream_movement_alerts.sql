SELECT trade_dt, symbol,
       CASE WHEN bid_pr > 1.05 * close_pr THEN 'up' WHEN ask_pr < 0.95 * close_pr THEN 'down' END AS direction,
       min(event_tm) AS first_tm, count(*) AS quote_count, close_pr
FROM ${prior_session_join}
WHERE 0 < bid_pr AND bid_pr <= ask_pr AND close_pr > 0 AND direction IS NOT NULL
GROUP BY ALL

WITH nearby AS (
    SELECT t.*, count(*) FILTER (q.event_tm <= t.event_tm) AS quotes_before,
           count(*) FILTER (q.event_tm > t.event_tm) AS quotes_after,
           min(bid_pr) AS low_bid_pr, max(ask_pr) AS high_ask_pr
    FROM (SELECT DISTINCT trade_dt, symbol, event_tm FROM trades) t
    JOIN ${two_sided_quotes} q
      ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol
     AND q.event_tm BETWEEN t.event_tm - INTERVAL 5 SECONDS AND t.event_tm + INTERVAL 5 SECONDS
    GROUP BY ALL
)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
       coalesce(quotes_before, 0) AS quotes_before, coalesce(quotes_after, 0) AS quotes_after, low_bid_pr, high_ask_pr
FROM trades
LEFT JOIN nearby USING (trade_dt, symbol, event_tm)

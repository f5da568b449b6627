SELECT t.*, count(q.event_tm) AS quote_count,
       count(*) FILTER (t.trade_pr BETWEEN q.bid_pr AND q.ask_pr) AS covering_count
FROM (SELECT DISTINCT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr FROM trades) t
LEFT JOIN quotes q
  ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange = t.exchange
 AND q.event_tm BETWEEN t.event_tm - INTERVAL 1 SECOND AND t.event_tm
GROUP BY ALL

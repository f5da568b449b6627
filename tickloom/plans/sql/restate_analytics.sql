WITH restated AS (
    WITH used AS ${corrected_trades}
    SELECT DISTINCT trade_dt, symbol, event_tm, bid_pr, last_trade_pr, last_mov_avg_pr, bid_pr_mv
    FROM ${analytics_of_used}
), published AS (WITH used AS (FROM trades) FROM ${analytics_of_used})
SELECT o.trade_dt, o.symbol, o.exchange, o.event_tm, o.event_seq_nb,
       o.last_trade_pr AS old_last_trade_pr, n.last_trade_pr AS new_last_trade_pr,
       o.last_mov_avg_pr AS old_last_mov_avg_pr, n.last_mov_avg_pr AS new_last_mov_avg_pr,
       o.bid_pr_mv AS old_bid_pr_mv, n.bid_pr_mv AS new_bid_pr_mv
FROM published o
JOIN restated n
  ON o.trade_dt = n.trade_dt AND o.symbol IS NOT DISTINCT FROM n.symbol AND o.event_tm = n.event_tm
 AND o.bid_pr = n.bid_pr
WHERE (o.last_trade_pr, o.last_mov_avg_pr, o.bid_pr_mv)
      IS DISTINCT FROM (n.last_trade_pr, n.last_mov_avg_pr, n.bid_pr_mv)

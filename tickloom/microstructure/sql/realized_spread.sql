SELECT t.trade_dt, t.exchange, count(*) AS trade_count,
       avg(20000 * side * CAST(t.trade_pr - t.mid_pr AS DOUBLE) / t.mid_pr) AS effective_bps,
       avg(20000 * side * CAST(t.trade_pr - m.mid_pr AS DOUBLE) / t.mid_pr) AS realized_bps,
       avg(20000 * side * CAST(m.mid_pr - t.mid_pr AS DOUBLE) / t.mid_pr) AS impact_bps
FROM ${trade_side} t
ASOF JOIN ${midpoints} m
  ON t.trade_dt = m.trade_dt AND t.symbol = m.symbol AND t.event_tm + INTERVAL 5 MINUTES >= m.event_tm
WHERE side <> 0 AND t.mid_pr IS NOT NULL
GROUP BY ALL

WITH priced AS ${priced_trades},
     differing AS (
         SELECT t.*, arg_max(e.trade_pr, (e.event_tm, e.event_seq_nb, e.trade_pr)) AS other_pr
         FROM (SELECT DISTINCT trade_dt, symbol, event_tm, trade_pr FROM priced) t
         JOIN priced e
           ON e.trade_dt = t.trade_dt AND e.symbol = t.symbol AND e.event_tm < t.event_tm AND e.trade_pr <> t.trade_pr
         GROUP BY ALL
     )
SELECT t.*, m.mid_pr,
       CAST(coalesce(nullif(sign(t.trade_pr - m.mid_pr), 0), sign(t.trade_pr - other_pr), 0) AS INTEGER) AS side,
       CASE WHEN t.trade_pr <> m.mid_pr THEN 'quote' WHEN other_pr IS NOT NULL THEN 'tick' ELSE 'none' END AS decided_by
FROM priced t
LEFT JOIN differing USING (trade_dt, symbol, event_tm, trade_pr)
ASOF LEFT JOIN ${midpoints} m ON t.trade_dt = m.trade_dt AND t.symbol = m.symbol AND t.event_tm > m.event_tm

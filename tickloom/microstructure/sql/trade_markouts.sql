SELECT t.*, m.mid_pr, CAST(m.mid_pr - t.trade_pr AS DECIMAL(19, 7)) AS markout_pr
FROM (SELECT *, unnest([1, 60, 300, 1800]) AS horizon_seconds FROM ${priced_trades}) t
ASOF LEFT JOIN ${midpoints} m
  ON t.trade_dt = m.trade_dt AND t.symbol = m.symbol AND t.event_tm + to_seconds(t.horizon_seconds) >= m.event_tm

SELECT DISTINCT trade_dt, symbol, prior_trade_dt, CAST(trade_dt - prior_trade_dt AS INTEGER) AS gap_days, close_pr
FROM ${prior_session_join}

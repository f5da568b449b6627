WITH closes AS ${session_close}
SELECT c.trade_dt, c.symbol, c.close_pr, p.close_pr AS prior_close_pr
FROM closes c
ASOF LEFT JOIN closes p ON c.symbol = p.symbol AND c.trade_dt > p.trade_dt

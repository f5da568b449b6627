SELECT * EXCLUDE (prior_trade_dt, close_pr), bid_pr - close_pr AS bid_pr_mv, ask_pr - close_pr AS ask_pr_mv
FROM ${prior_session_join}

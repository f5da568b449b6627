SELECT trade_dt, * EXCLUDE (trade_dt) FROM trades WHERE trade_dt = (SELECT max(trade_dt) FROM trades)

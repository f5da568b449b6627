SELECT * FROM ${quote_trade_analytical} WHERE trade_dt = (SELECT max(trade_dt) FROM quotes)

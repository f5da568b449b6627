SELECT * FROM ${quote_trade_analytical}

SELECT * EXCLUDE (rec_type, trade_pr) FROM ${quote_trade_tape} WHERE rec_type = 'Q'

SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, trades_so_far FROM ${quote_trade_tape}

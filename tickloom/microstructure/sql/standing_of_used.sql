-- Of the quotes in the caller's relation `used`, the one that wins each instant on its exchange.
SELECT * FROM used
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm
                           ORDER BY event_seq_nb DESC, bid_pr DESC, bid_size DESC, ask_pr DESC, ask_size DESC) = 1

-- The close of each symbol and session of the trades in the caller's relation `used`.
SELECT trade_dt, symbol, event_tm AS close_tm, window_trades, mov_avg_pr AS close_pr
FROM ${averages_of_used}
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm DESC) = 1

WITH prices AS (
    SELECT trade_dt, symbol, time_bucket(INTERVAL 5 MINUTES, event_tm) AS block,
           last(trade_pr ORDER BY event_tm, event_seq_nb, trade_pr) AS price
    FROM ${priced_trades}
    GROUP BY ALL
), moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY trade_dt, symbol ORDER BY block)) AS log_return FROM prices
)
SELECT trade_dt, symbol, count(log_return) AS return_count, sqrt(sum(log_return * log_return)) AS volatility,
       max(abs(log_return)) AS largest_move
FROM moves
GROUP BY ALL

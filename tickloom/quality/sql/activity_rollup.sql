SELECT CASE grouping(trade_dt, exchange, symbol)
            WHEN 0 THEN 'symbol' WHEN 1 THEN 'exchange' WHEN 3 THEN 'session' ELSE 'total' END AS level,
       trade_dt, exchange, symbol,
       count(*) FILTER (rec_type = 'T') AS trade_count, count(*) FILTER (rec_type = 'Q') AS quote_count,
       count(DISTINCT symbol) AS symbol_count, quote_count / nullif(trade_count, 0) AS quotes_per_trade
FROM ${quote_trade_union}
GROUP BY ROLLUP (trade_dt, exchange, symbol)
HAVING count(*) > 0

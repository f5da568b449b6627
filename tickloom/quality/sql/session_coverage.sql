WITH tape AS ${quote_trade_union},
     lifetimes AS (SELECT symbol, min(trade_dt) AS first_dt, max(trade_dt) AS last_dt FROM tape GROUP BY symbol)
SELECT l.symbol, c.trade_dt,
       count(*) FILTER (rec_type = 'T') AS trade_count, count(*) FILTER (rec_type = 'Q') AS quote_count,
       CASE WHEN trade_count > 0 AND quote_count > 0 THEN 'both' WHEN trade_count > 0 THEN 'trades_only'
            WHEN quote_count > 0 THEN 'quotes_only' ELSE 'absent' END AS coverage
FROM lifetimes l
JOIN (SELECT DISTINCT trade_dt FROM tape) c ON c.trade_dt BETWEEN l.first_dt AND l.last_dt
LEFT JOIN tape t ON t.symbol = l.symbol AND t.trade_dt = c.trade_dt
WHERE l.symbol IS NOT NULL
GROUP BY l.symbol, c.trade_dt

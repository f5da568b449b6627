WITH used AS ${priced_trades}
SELECT g.trade_dt, g.mark_tm,
       count(*) FILTER (last_trade_pr > close_pr) AS advancing, count(*) FILTER (last_trade_pr < close_pr) AS declining,
       count(*) FILTER (last_trade_pr = close_pr) AS unchanged, avg(last_trade_pr / close_pr) AS market_level
FROM ${filled_price_grid} g
ASOF LEFT JOIN ${closes_of_used} c ON g.symbol = c.symbol AND g.trade_dt > c.trade_dt
WHERE minute(g.mark_tm) % 5 = 0
GROUP BY ALL

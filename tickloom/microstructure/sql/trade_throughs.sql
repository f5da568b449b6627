WITH used AS (FROM quotes WHERE symbol IS NOT NULL AND exchange IS NOT NULL),
     priced AS ${priced_trades},
     away AS (
         SELECT t.*, max(bid_pr) FILTER (bid_pr > 0 AND bid_size > 0) AS away_bid_pr,
                min(ask_pr) FILTER (ask_pr > 0 AND ask_size > 0) AS away_ask_pr
         FROM (SELECT DISTINCT trade_dt, symbol, exchange, event_tm FROM priced) t
         JOIN (SELECT DISTINCT trade_dt, symbol, exchange FROM used) v
           ON v.trade_dt = t.trade_dt AND v.symbol = t.symbol AND v.exchange <> t.exchange
         ASOF JOIN ${standing_of_used} s
           ON s.trade_dt = t.trade_dt AND s.symbol = t.symbol AND s.exchange = v.exchange AND t.event_tm > s.event_tm
         WHERE s.event_tm >= t.event_tm - INTERVAL 10 SECONDS
         GROUP BY ALL
     )
SELECT priced.*, away_bid_pr, away_ask_pr
FROM priced
JOIN away USING (trade_dt, symbol, exchange, event_tm)
WHERE trade_pr < away_bid_pr OR trade_pr > away_ask_pr

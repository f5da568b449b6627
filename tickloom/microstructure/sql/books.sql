-- At each quoted instant of a symbol: every exchange's standing quote, beside the best live prices.
WITH used AS (FROM quotes WHERE symbol IS NOT NULL AND exchange IS NOT NULL)
SELECT i.trade_dt, i.symbol, i.event_tm, s.exchange, s.bid_size, s.ask_size,
       CASE WHEN s.bid_pr > 0 AND s.bid_size > 0 THEN s.bid_pr END AS live_bid,
       CASE WHEN s.ask_pr > 0 AND s.ask_size > 0 THEN s.ask_pr END AS live_ask,
       max(live_bid) OVER instant AS best_bid_pr, min(live_ask) OVER instant AS best_ask_pr
FROM (SELECT DISTINCT trade_dt, symbol, event_tm FROM used) i
JOIN (SELECT DISTINCT trade_dt, symbol, exchange FROM used) v USING (trade_dt, symbol)
ASOF JOIN ${standing_of_used} s
  ON s.trade_dt = i.trade_dt AND s.symbol = i.symbol AND s.exchange = v.exchange AND i.event_tm >= s.event_tm
WINDOW instant AS (PARTITION BY i.trade_dt, i.symbol, i.event_tm)

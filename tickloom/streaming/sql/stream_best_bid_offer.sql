SELECT trade_dt, symbol, event_tm AS as_of_tm, exchange_count, best_bid_pr, best_bid_size, best_ask_pr, best_ask_size
FROM ${best_bid_offer}
JOIN (SELECT trade_dt, symbol, count(DISTINCT exchange) AS exchange_count FROM quotes GROUP BY ALL)
     USING (trade_dt, symbol)
QUALIFY event_tm = max(event_tm) OVER (PARTITION BY trade_dt, symbol)

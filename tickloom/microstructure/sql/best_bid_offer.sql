SELECT trade_dt, symbol, event_tm,
       best_bid_pr, CAST(sum(bid_size) FILTER (live_bid = best_bid_pr) AS BIGINT) AS best_bid_size,
       best_ask_pr, CAST(sum(ask_size) FILTER (live_ask = best_ask_pr) AS BIGINT) AS best_ask_size,
       CASE WHEN best_bid_pr < best_ask_pr THEN 'normal' WHEN best_bid_pr = best_ask_pr THEN 'locked'
            WHEN best_bid_pr > best_ask_pr THEN 'crossed' ELSE 'incomplete' END AS market_state
FROM ${books}
GROUP BY ALL

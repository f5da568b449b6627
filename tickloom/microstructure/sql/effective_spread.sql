SELECT t.trade_dt, t.symbol, t.exchange, count(*) AS trade_count, count(mid_pr) AS matched_count,
       count(*) FILTER (bid_pr < trade_pr AND trade_pr < ask_pr) AS improved_count,
       avg((ask_pr - bid_pr) / mid_pr) * 10000 AS quoted_bps,
       avg(2 * abs(trade_pr - mid_pr) / mid_pr) * 10000 AS effective_bps
FROM ${priced_trades} t
ASOF LEFT JOIN (
    FROM ${two_sided_quotes}
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC, bid_pr DESC, ask_pr DESC) = 1
) q ON t.trade_dt = q.trade_dt AND t.symbol = q.symbol AND t.exchange = q.exchange AND t.event_tm > q.event_tm
GROUP BY ALL

WITH flows AS (
    SELECT *, CAST(bid_pr >= lag(bid_pr) OVER w AS BIGINT) * bid_size
            - CAST(bid_pr <= lag(bid_pr) OVER w AS BIGINT) * lag(bid_size) OVER w
            - CAST(ask_pr <= lag(ask_pr) OVER w AS BIGINT) * ask_size
            + CAST(ask_pr >= lag(ask_pr) OVER w AS BIGINT) * lag(ask_size) OVER w AS flow
    FROM ${two_sided_quotes}
    WHERE bid_size > 0 AND ask_size > 0
    WINDOW w AS (PARTITION BY trade_dt, symbol, exchange
                 ORDER BY event_tm, event_seq_nb, bid_pr, bid_size, ask_pr, ask_size)
)
SELECT trade_dt, symbol, time_bucket(INTERVAL 5 MINUTES, event_tm) AS bar_start,
       CAST(coalesce(sum(flow), 0) AS BIGINT) AS net_flow, count(*) AS quote_count
FROM flows
GROUP BY ALL

SELECT symbol, CAST(hour(event_tm) * 60 + minute(event_tm) // 30 * 30 AS INTEGER) AS slot_minute,
       count(*) AS quote_count, count(DISTINCT trade_dt) AS session_count,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS quote_share,
       CAST((CAST(quantile_disc(ask_pr - bid_pr, 0.5) AS DECIMAL(24, 6)) - quantile_disc(bid_pr - ask_pr, 0.5)) * 0.5
            AS DECIMAL(19, 7)) AS median_spread
FROM ${two_sided_quotes}
GROUP BY symbol, slot_minute

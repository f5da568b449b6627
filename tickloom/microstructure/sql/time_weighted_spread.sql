WITH used AS ${two_sided_quotes},
     timed AS (
         SELECT *, coalesce(lead(epoch_us(event_tm)) OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm)
                            - epoch_us(event_tm), 0) AS stood_us
         FROM ${standing_of_used}
     )
SELECT trade_dt, symbol, exchange, CAST(sum(stood_us) AS BIGINT) AS covered_us,
       sum(CAST(ask_pr - bid_pr AS DOUBLE) * stood_us) / nullif(covered_us, 0) AS avg_spread,
       sum(CAST(mid_pr AS DOUBLE) * stood_us) / nullif(covered_us, 0) AS avg_mid,
       sum((CAST(bid_size AS DOUBLE) + ask_size) * stood_us) / nullif(covered_us, 0) AS avg_depth
FROM timed
GROUP BY trade_dt, symbol, exchange

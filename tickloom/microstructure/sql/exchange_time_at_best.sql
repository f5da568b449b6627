WITH timed AS (
    SELECT *,
           lead(epoch_us(event_tm)) OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm)
               - epoch_us(event_tm) AS stood_us,
           max(epoch_us(event_tm)) OVER session - min(epoch_us(event_tm)) OVER session AS span_us
    FROM ${books}
    WINDOW session AS (PARTITION BY trade_dt, symbol)
)
SELECT trade_dt, symbol, exchange,
       CAST(coalesce(sum(stood_us) FILTER (live_bid = best_bid_pr), 0) AS BIGINT) AS best_bid_us,
       CAST(coalesce(sum(stood_us) FILTER (live_ask = best_ask_pr), 0) AS BIGINT) AS best_ask_us, span_us
FROM timed
GROUP BY ALL

WITH changes AS (
    FROM ${best_bid_offer}
    QUALIFY market_state IS DISTINCT FROM lag(market_state) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm)
)
SELECT trade_dt, symbol, market_state, event_tm AS from_tm,
       lead(event_tm) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm) AS to_tm,
       epoch_us(to_tm) - epoch_us(event_tm) AS lasted_us
FROM changes
QUALIFY market_state IN ('locked', 'crossed')

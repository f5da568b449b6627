WITH used AS ${priced_trades},
     marks AS (
         SELECT trade_dt, symbol,
                unnest(generate_series(trade_dt + TIME '09:30', trade_dt + TIME '16:00', INTERVAL 1 MINUTE)) AS mark_tm
         FROM (SELECT DISTINCT trade_dt, symbol FROM used)
     )
SELECT m.*, t.trade_pr AS last_trade_pr, t.event_tm AS last_trade_tm
FROM marks m
ASOF LEFT JOIN (
    FROM used
    QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, event_tm ORDER BY event_seq_nb DESC, trade_pr DESC) = 1
) t ON m.trade_dt = t.trade_dt AND m.symbol = t.symbol AND m.mark_tm >= t.event_tm

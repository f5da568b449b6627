WITH sent AS (FROM ${quote_trade_union} WHERE exchange IS NOT NULL),
     silences AS (
         SELECT trade_dt, exchange,
                lag(event_tm) OVER (PARTITION BY trade_dt, exchange ORDER BY event_tm) AS silent_from,
                event_tm AS silent_to, epoch_us(event_tm) - epoch_us(silent_from) AS silent_us
         FROM sent
         QUALIFY silent_us > 600000000
     )
SELECT s.*, count(o.event_tm) AS others_count
FROM silences s
LEFT JOIN sent o
  ON o.trade_dt = s.trade_dt AND o.exchange <> s.exchange AND o.event_tm > s.silent_from AND o.event_tm < s.silent_to
GROUP BY ALL

WITH counted AS (
    SELECT trade_dt, exchange, span_seconds,
           count(*) OVER (PARTITION BY trade_dt, exchange, span_seconds ORDER BY epoch_us(event_tm)
                          RANGE (span_seconds * 1000000 - 1) PRECEDING) AS peak_count,
           event_tm AS peak_end_tm
    FROM (SELECT *, unnest([1, 60]) AS span_seconds FROM ${quote_trade_union})
)
SELECT * FROM counted
QUALIFY row_number() OVER (PARTITION BY trade_dt, exchange, span_seconds ORDER BY peak_count DESC, peak_end_tm) = 1

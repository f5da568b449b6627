WITH used AS (
    SELECT *, bool_or(arrival_tm > TIMESTAMP '2024-03-20 12:00:00')
              OVER (PARTITION BY trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb) AS superseded_later
    FROM ticks
    WHERE rec_type IN ('T', 'Q')
    QUALIFY arrival_tm <= TIMESTAMP '2024-03-20 12:00:00'
)
SELECT * FROM ${winners_of_used}

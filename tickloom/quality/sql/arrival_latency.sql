WITH delays AS (
    SELECT trade_dt, exchange, list(epoch_us(first_arrival_tm) - epoch_us(event_tm)).list_sort() AS sorted,
           count(*) AS tick_count, count(*) FILTER (first_arrival_tm < event_tm) AS negative_count
    FROM ${max_arrival}
    WHERE event_tm IS NOT NULL AND first_arrival_tm IS NOT NULL
    GROUP BY trade_dt, exchange
)
SELECT trade_dt, exchange, tick_count, negative_count,
       sorted[(tick_count * 50 + 99) // 100] AS p50_us, sorted[(tick_count * 95 + 99) // 100] AS p95_us,
       sorted[(tick_count * 99 + 99) // 100] AS p99_us, sorted[tick_count] AS max_us
FROM delays

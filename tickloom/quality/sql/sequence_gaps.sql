WITH numbers AS (
    SELECT DISTINCT rec_type, trade_dt, symbol, exchange, CAST(event_seq_nb AS HUGEINT) AS number
    FROM ${quote_trade_union}
), steps AS (
    SELECT *, lag(number) OVER (PARTITION BY rec_type, trade_dt, symbol, exchange ORDER BY number) AS before
    FROM numbers
)
SELECT rec_type, trade_dt, symbol, exchange, CAST(before + 1 AS BIGINT) AS missing_from,
       CAST(number - 1 AS BIGINT) AS missing_to, TRY_CAST(number - before - 1 AS BIGINT) AS missing_count
FROM steps
WHERE number - before > 1

SELECT trade_dt, symbol, count(*) AS approx_count,
       CAST(sum(count(*)) OVER (PARTITION BY trade_dt) AS BIGINT) AS session_quotes
FROM quotes
WHERE symbol IS NOT NULL
GROUP BY trade_dt, symbol
QUALIFY approx_count * 50 >= session_quotes

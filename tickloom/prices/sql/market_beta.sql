WITH paired AS (
    SELECT *, avg(log_return) OVER (
               PARTITION BY period ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS market
    FROM ${half_hour_returns}
    QUALIFY market IS NOT NULL
)
SELECT symbol, count(*) AS period_count,
       CASE WHEN min(market) < max(market) THEN regr_slope(log_return, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(log_return) < max(log_return)
            THEN pow(corr(log_return, market), 2) END AS r_squared
FROM paired
GROUP BY symbol
HAVING count(*) >= 10

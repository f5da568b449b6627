WITH used AS (FROM ${two_sided_quotes} WHERE bid_size > 0 AND ask_size > 0),
     observed AS (
         SELECT symbol, (bid_size - ask_size) / (CAST(bid_size AS BIGINT) + ask_size) AS x,
                (lead(mid_pr) OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm) - mid_pr)
                    / mid_pr * 10000 AS y
         FROM ${standing_of_used}
         QUALIFY y IS NOT NULL
     )
SELECT symbol, count(*) AS observations, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) < max(y) THEN pow(corr(y, x), 2) END AS r_squared
FROM observed
GROUP BY symbol
HAVING count(*) >= 10 AND min(x) < max(x)

WITH used AS ${priced_trades},
     moves AS (
         SELECT trade_dt, symbol, close_pr, lag(close_pr) OVER (PARTITION BY symbol ORDER BY trade_dt) AS prior_close_pr,
                CAST((close_pr - prior_close_pr) * 10000000000 AS HUGEINT)
                    / CAST(prior_close_pr * 10000000000 AS HUGEINT) AS change_ratio
         FROM ${closes_of_used}
     )
SELECT trade_dt, CASE WHEN change_ratio > 0 THEN 'gainer' ELSE 'loser' END AS side,
       CAST(row_number() OVER (PARTITION BY trade_dt, side ORDER BY abs(change_ratio) DESC, symbol) AS INTEGER) AS place,
       symbol, close_pr, prior_close_pr, change_ratio
FROM moves
WHERE change_ratio <> 0
QUALIFY place <= 10

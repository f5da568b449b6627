WITH published AS ${session_close},
     revised AS (WITH used AS ${corrected_trades} FROM ${closes_of_used})
SELECT n.trade_dt, n.symbol, o.close_pr AS old_close_pr, n.close_pr AS new_close_pr,
       CAST(n.close_pr - o.close_pr AS DECIMAL(23, 10)) AS change_pr
FROM revised n
LEFT JOIN published o ON o.trade_dt = n.trade_dt AND o.symbol IS NOT DISTINCT FROM n.symbol
WHERE n.trade_dt IN (SELECT trade_dt FROM trades) AND n.close_pr IS DISTINCT FROM o.close_pr

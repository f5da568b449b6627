WITH used AS ${priced_trades},
     peaks AS (SELECT *, max(trade_pr) OVER (PARTITION BY symbol ORDER BY event_tm) AS peak_pr FROM used),
     deepest AS (
         FROM peaks
         QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY
             CAST(CAST(trade_pr AS DECIMAL(30, 6)) * 1000000 AS HUGEINT) * 100000000000000000000
                 // CAST(CAST(peak_pr AS DECIMAL(30, 6)) * 1000000 AS HUGEINT),
             event_tm) = 1
     )
SELECT symbol, 1 - trade_pr / peak_pr AS drawdown, peak_pr,
       (SELECT min(event_tm) FROM used u WHERE u.symbol = d.symbol AND u.trade_pr = d.peak_pr) AS peak_tm,
       trade_pr AS trough_pr, event_tm AS trough_tm
FROM deepest d

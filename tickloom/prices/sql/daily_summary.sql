WITH used AS ${priced_trades},
     sessions AS (
         SELECT trade_dt, symbol, first(trade_pr ORDER BY event_tm, event_seq_nb, trade_pr) AS open_pr,
                max(trade_pr) AS high_pr, min(trade_pr) AS low_pr, count(*) AS trade_count
         FROM used
         GROUP BY ALL
     )
SELECT sessions.*, close_pr, open_pr - lag(close_pr) OVER w AS gap_pr, close_pr - lag(close_pr) OVER w AS change_pr,
       CAST(CAST((CAST(sum(close_pr) OVER w * 20000000000 AS HUGEINT) + count(*) OVER w) // (2 * count(*) OVER w)
                 AS DECIMAL(22, 0)) * 0.0000000001 AS DECIMAL(22, 10)) AS avg_close_pr
FROM sessions
JOIN ${closes_of_used} USING (trade_dt, symbol)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_dt ROWS 4 PRECEDING)

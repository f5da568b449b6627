WITH used AS (
    FROM ticks
    WHERE rec_type = 'T' AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND event_tm IS NOT NULL
      AND trade_pr IS NOT NULL
)
SELECT trade_dt, symbol, date_trunc('minute', event_tm) AS bar_start,
       first(trade_pr ORDER BY event_tm, event_seq_nb NULLS FIRST, trade_pr) AS open_pr,
       max(trade_pr) AS high_pr, min(trade_pr) AS low_pr,
       last(trade_pr ORDER BY event_tm, event_seq_nb NULLS FIRST, trade_pr) AS last_pr, count(*) AS trade_count
FROM ${winners_of_used}
WHERE trade_pr > 0
GROUP BY ALL

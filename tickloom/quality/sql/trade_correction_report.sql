SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb,
       first(trade_pr ORDER BY arrival_tm, trade_pr DESC) AS first_pr,
       first(trade_pr ORDER BY arrival_tm DESC, trade_pr DESC) AS final_pr,
       CAST(CAST(final_pr AS DECIMAL(19, 6)) - first_pr AS DECIMAL(19, 6)) AS change_pr,
       epoch_us(max(arrival_tm)) - epoch_us(min(arrival_tm)) AS delay_us, count(DISTINCT arrival_tm) AS arrivals
FROM ticks
WHERE rec_type = 'T' AND arrival_tm IS NOT NULL AND trade_pr IS NOT NULL
GROUP BY trade_dt, symbol, exchange, event_tm, event_seq_nb
HAVING first_pr <> final_pr

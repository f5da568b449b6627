SELECT bar_minutes, trade_dt, symbol, time_bucket(to_minutes(bar_minutes), event_tm) AS bar_start,
       first(trade_pr ORDER BY event_tm, event_seq_nb, trade_pr) AS open_pr,
       max(trade_pr) AS high_pr, min(trade_pr) AS low_pr,
       last(trade_pr ORDER BY event_tm, event_seq_nb, trade_pr) AS last_pr, count(*) AS trade_count
FROM (SELECT *, unnest([1, 5, 30]) AS bar_minutes FROM ${priced_trades})
GROUP BY ALL

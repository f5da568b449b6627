-- The text of each column in a JSON line, after any byte-order mark.
SELECT 'json' AS source, file_path, raw_line,
       CASE WHEN json_valid(line) THEN json_type(line) <> 'OBJECT' ELSE line <> '' END AS is_malformed,
       NOT (map_contains(f, 'symbol') AND map_contains(f, 'exchange')) AS lacks_key,
       f['trade_dt'] AS trade_dt, f['event_type'] AS rec_type, f['symbol'] AS symbol, f['exchange'] AS exchange,
       f['event_tm'] AS event_tm, f['event_seq_nb'] AS event_seq_nb, f['file_tm'] AS arrival_tm,
       f['price'] AS trade_pr, f['bid_pr'] AS bid_pr, f['bid_size'] AS bid_size, f['ask_pr'] AS ask_pr,
       f['ask_size'] AS ask_size
FROM (SELECT *, ltrim(raw_line, chr(65279)) AS line FROM json_lines)
LEFT JOIN (SELECT raw_line, map_from_entries(list((key, text))) AS f FROM ${json_members} GROUP BY 1) USING (raw_line)

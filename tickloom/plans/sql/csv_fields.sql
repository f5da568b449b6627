-- The text of each column in a CSV line, after any byte-order mark.
SELECT 'csv' AS source, file_path, raw_line, false AS is_malformed, false AS lacks_key,
       f[1] AS trade_dt, f[3] AS rec_type, f[4] AS symbol, f[7] AS exchange, f[5] AS event_tm, f[6] AS event_seq_nb,
       f[2] AS arrival_tm, f[8] AS trade_pr, f[8] AS bid_pr, f[9] AS bid_size, f[10] AS ask_pr, f[11] AS ask_size
FROM (SELECT *, string_split(ltrim(raw_line, chr(65279)), ',') AS f FROM csv_lines)

SELECT string_split(file_path, '/')[2] AS delivery, key AS json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS value_type,
       count(*) AS line_count,
       key IN ('trade_dt', 'file_tm', 'event_type', 'symbol', 'exchange', 'event_tm', 'event_seq_nb', 'price',
               'bid_pr', 'bid_size', 'ask_pr', 'ask_size') AS is_declared
FROM json_lines
JOIN ${json_members} USING (raw_line)
GROUP BY ALL

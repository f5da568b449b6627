SELECT source, file_path, count(*) AS line_count,
       count(*) FILTER (reject_reason IS NULL AND rec_type = 'T') AS trade_count,
       count(*) FILTER (reject_reason IS NULL AND rec_type = 'Q') AS quote_count,
       count(reject_reason) AS reject_count
FROM ${judged_lines}
GROUP BY source, file_path

SELECT source, string_split(file_path, '/')[2] AS delivery, count(*) AS line_count,
       count(*) FILTER (reject_reason = 'bad_json') AS bad_json,
       count(*) FILTER (reject_reason = 'missing_field') AS missing_field,
       count(*) FILTER (reject_reason = 'unknown_type') AS unknown_type,
       count(*) FILTER (reject_reason = 'bad_date') AS bad_date,
       count(*) FILTER (reject_reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (reject_reason = 'bad_number') AS bad_number,
       count(reject_reason) / count(*) AS reject_share
FROM ${judged_lines}
GROUP BY ALL

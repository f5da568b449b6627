-- The top-level members of each distinct line that is a JSON object; of repeated keys, the last.
SELECT raw_line, member.key, member.type, member.value ->> '$' AS text
FROM (SELECT DISTINCT raw_line, CASE WHEN json_valid(line) THEN line END AS document
      FROM (SELECT raw_line, ltrim(raw_line, chr(65279)) AS line FROM json_lines)),
     json_each(document) AS member
WHERE json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY raw_line, member.key ORDER BY member.id DESC) = 1

-- Accepted lines with missing values as nulls.
-- uses: upload_lines, missing_tokens
SELECT file_id, line_no, dataset, names, [if(list_contains(tokens, field), NULL, field) FOR field IN fields] AS cells
FROM (SELECT *, (SELECT list(token) FROM missing_tokens) AS tokens FROM upload_lines WHERE reason IS NULL)

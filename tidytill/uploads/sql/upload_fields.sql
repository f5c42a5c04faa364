-- Every uploaded line that is not blank, with its unquoted fields; null if it cannot be split.
-- uses: whitespace
WITH bodies AS (
    SELECT *, if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS body FROM csv_lines
)
SELECT
    file_id, line_no, line_text,
    CASE WHEN regexp_full_match(',' || body, '(,("([^"]|"")*"|[^",][^,]*|))+') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] END AS fields
FROM bodies
WHERE trim(body, (FROM whitespace)) <> ''

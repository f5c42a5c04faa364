-- The data lines of accepted files, each with its header's names and any reason to reject it.
-- uses: upload_fields, check_input_files
SELECT
    line.*,
    dataset,
    header.fields AS names,
    CASE WHEN line.fields IS NULL THEN 'bad_quotes' WHEN len(line.fields) > len(header.fields) THEN 'extra_fields' END
        AS reason
FROM upload_fields AS line
JOIN upload_fields AS header USING (file_id)
JOIN check_input_files USING (file_id)
WHERE verdict = 'ok' AND header.line_no = 1 AND line.line_no > 1

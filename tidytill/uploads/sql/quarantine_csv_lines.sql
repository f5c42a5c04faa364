-- uses: upload_lines
SELECT file_id, line_no, dataset, reason, line_text FROM upload_lines WHERE reason IS NOT NULL

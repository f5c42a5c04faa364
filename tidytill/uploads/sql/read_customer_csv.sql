-- uses: upload_records
SELECT
    file_id,
    line_no,
    cells[list_position(names, 'customer_id')] AS customer_id,
    cells[list_position(names, 'name')] AS name,
    cells[list_position(names, 'email')] AS email,
    cells[list_position(names, 'region')] AS region,
    cells[list_position(names, 'signup_date')] AS signup_date,
    received_at
FROM upload_records
JOIN csv_files USING (file_id, dataset)
WHERE dataset = 'customers'

-- uses: upload_fields
WITH described AS (
    SELECT
        file.file_id,
        dataset,
        header.line_no IS NULL AS is_empty,
        header.fields AS names,
        CASE dataset
            WHEN 'customers' THEN ['customer_id', 'name', 'email', 'region', 'signup_date']
            WHEN 'orders' THEN ['order_id', 'customer_id', 'product', 'amount', 'order_date', 'status']
            ELSE []
        END AS required,
        (SELECT count(*) FROM upload_fields AS line WHERE line.file_id = file.file_id AND line.line_no > 1)
            AS data_lines
    FROM csv_files AS file
    LEFT JOIN upload_fields AS header ON header.file_id = file.file_id AND header.line_no = 1
)
SELECT
    file_id,
    dataset,
    CASE
        WHEN is_empty THEN 'empty'
        WHEN names IS NULL OR len(lacking) > 0 THEN 'bad_header'
        WHEN data_lines = 0 THEN 'header_only'
        ELSE 'ok'
    END AS verdict,
    coalesce(array_to_string(lacking, ','), '') AS missing_columns,
    data_lines
FROM (SELECT *, [name FOR name IN required IF NOT list_contains(coalesce(names, []), name)] AS lacking FROM described)

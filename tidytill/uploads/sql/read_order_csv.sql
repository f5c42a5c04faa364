-- uses: upload_records, whitespace
SELECT
    file_id,
    line_no,
    cells[list_position(names, 'order_id')] AS order_id,
    cells[list_position(names, 'customer_id')] AS customer_id,
    cells[list_position(names, 'product')] AS product,
    CASE WHEN regexp_full_match(figure, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(figure AS DOUBLE))
        THEN try_cast(figure AS DOUBLE) END AS amount,
    cells[list_position(names, 'order_date')] AS order_date,
    cells[list_position(names, 'status')] AS status
FROM (SELECT *, trim(cells[list_position(names, 'amount')], (FROM whitespace)) AS figure FROM upload_records)
WHERE dataset = 'orders'

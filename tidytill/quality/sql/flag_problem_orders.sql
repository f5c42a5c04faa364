-- uses: order_records, catalog_rows
WITH judged AS (
    SELECT
        order_id, customer_id, product,
        if(is_keyless, 'keyless', concat_ws(
            ',',
            CASE WHEN order_id IS NULL THEN 'no_order_id' END,
            CASE
                WHEN customer_id IS NULL THEN 'no_customer_id'
                WHEN NOT EXISTS (FROM raw_customers AS c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer'
            END,
            CASE WHEN NOT EXISTS (FROM catalog_rows WHERE product_name = product) THEN 'unknown_product' END,
            CASE WHEN known_amount IS NULL THEN 'no_amount' END,
            CASE WHEN order_date IS NULL THEN 'no_date' END,
            CASE WHEN defaulted THEN 'unknown_status' END
        )) AS problems
    FROM order_records AS o
    WHERE message_id IS NULL
)
FROM judged WHERE problems <> ''

-- uses: order_records, product_median_amounts
SELECT DISTINCT
    message_id, order_id, customer_id, product, coalesce(known_amount, median_amount) AS amount,
    order_date, status, order_year_month, sent_at
FROM order_records
LEFT JOIN product_median_amounts USING (product)
WHERE message_id IS NOT NULL AND NOT is_keyless

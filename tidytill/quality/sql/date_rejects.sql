-- uses: customer_records, filled_orders
SELECT 'customers' AS table_name, customer_id AS record_id, date_text
FROM customer_records
WHERE message_id IS NULL AND date_text IS NOT NULL AND signup_date IS NULL
UNION ALL
SELECT 'orders', order_id, date_text FROM filled_orders WHERE date_text IS NOT NULL AND order_date IS NULL

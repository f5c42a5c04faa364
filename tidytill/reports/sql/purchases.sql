-- uses: clean_orders
FROM clean_orders
WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL

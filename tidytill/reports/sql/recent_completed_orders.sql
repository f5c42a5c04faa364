-- uses: clean_orders, latest_date
SELECT *, (FROM latest_date) - 90 AS cutoff_date
FROM clean_orders
WHERE status = 'completed' AND order_date >= (FROM latest_date) - 90

-- uses: clean_orders
SELECT max(order_date) AS latest FROM clean_orders

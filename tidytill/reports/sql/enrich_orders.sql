-- uses: clean_orders, clean_customers, catalog_rows
SELECT *
FROM clean_orders
LEFT JOIN clean_customers USING (customer_id)
LEFT JOIN catalog_rows ON product = product_name

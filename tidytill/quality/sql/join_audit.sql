-- uses: enrich_orders
SELECT
    count(*) AS joined_rows,
    count(*) - (SELECT count(*) FROM clean_orders) AS added_rows,
    count(*) - count(name) AS unmatched_customers,
    count(*) - count(category) AS unmatched_products
FROM enrich_orders

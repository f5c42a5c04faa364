-- uses: purchases, catalog_rows
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS support
    FROM (SELECT DISTINCT customer_id, order_date, product FROM purchases)
    WHERE product IN (SELECT product_name FROM catalog_rows)
)
SELECT
    a.product AS product_a,
    b.product AS product_b,
    count(*) AS num_baskets,
    count(*) / a.support AS confidence_a,
    count(*) / b.support AS confidence_b,
    count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM items) / (a.support * b.support) AS lift
FROM items AS a
JOIN items AS b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product < b.product
GROUP BY a.product, b.product, a.support, b.support
HAVING count(*) >= 2

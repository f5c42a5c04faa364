-- uses: enrich_orders
WITH sold AS (
    SELECT category, product_id, product_name, count(order_id) AS num_orders,
        coalesce(sum(amount::DECIMAL(38, 8)), 0)::DOUBLE AS total_revenue
    FROM enrich_orders
    WHERE status = 'completed' AND category IS NOT NULL
    GROUP BY ALL
)
SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY round(total_revenue, 4) DESC, product_id))::INTEGER
        AS category_rank,
    product_id, product_name, total_revenue, num_orders,
    total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY category), 0) AS revenue_share
FROM sold
QUALIFY category_rank <= 5

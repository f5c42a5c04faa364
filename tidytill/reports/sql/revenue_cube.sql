-- uses: enrich_orders
SELECT
    grouping(order_year_month, region, category)::INTEGER AS rollup_level,
    order_year_month, region, category,
    coalesce(sum(amount::DECIMAL(38, 8)), 0)::DOUBLE AS total_revenue,
    count(order_id) AS num_orders,
    count(DISTINCT customer_id) AS num_customers
FROM enrich_orders
WHERE status = 'completed'
GROUP BY CUBE (order_year_month, region, category)
HAVING count(*) > 0

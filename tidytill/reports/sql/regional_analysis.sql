-- uses: enrich_orders
WITH totals AS (
    SELECT
        region,
        count(order_id) AS num_orders,
        coalesce(sum(amount::DECIMAL(38, 8)), 0)::DOUBLE AS revenue,
        count(DISTINCT customer_id) AS num_customers
    FROM enrich_orders
    WHERE region IS NOT NULL
    GROUP BY ALL
)
SELECT
    region,
    num_orders,
    round_even(revenue * 100, 0) / 100 AS total_revenue,
    num_customers,
    round_even(revenue / num_customers * 100, 0) / 100 AS avg_revenue_per_customer
FROM totals

-- uses: monthly_revenue, upsert_orders, catalog_rows
WITH refreshed AS (
    SELECT order_year_month, coalesce(sum(amount::DECIMAL(38, 8)), 0)::DOUBLE AS revenue_after
    FROM upsert_orders
    LEFT JOIN catalog_rows ON product = product_name
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_year_month,
    total_revenue AS revenue_before,
    revenue_after,
    coalesce(abs(revenue_after - total_revenue) > 0.001, true) AS restated
FROM monthly_revenue
FULL JOIN refreshed USING (order_year_month)

-- uses: enrich_orders
SELECT order_year_month, coalesce(sum(amount::DECIMAL(38, 8)), 0)::DOUBLE AS total_revenue
FROM enrich_orders
WHERE status = 'completed' AND order_date IS NOT NULL
GROUP BY ALL

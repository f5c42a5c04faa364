-- uses: enrich_orders
SELECT category, coalesce(sum(amount::DECIMAL(38, 8)), 0)::DOUBLE AS revenue, count(amount) AS num_amounts,
    count(order_id) AS num_orders
FROM enrich_orders
WHERE status = 'completed' AND category IS NOT NULL
GROUP BY ALL

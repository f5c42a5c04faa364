-- uses: enrich_orders, top_customers
WITH judged AS (
    SELECT
        amount,
        unnest(['monthly_revenue', 'top_customers', 'category_performance', 'regional_analysis']) AS report,
        unnest([
            CASE WHEN status <> 'completed' THEN 'not_completed' WHEN order_date IS NULL THEN 'no_date' END,
            CASE
                WHEN status <> 'completed' THEN 'not_completed'
                WHEN name IS NULL THEN 'no_customer'
                WHEN customer_id NOT IN (SELECT customer_id FROM top_customers) THEN 'below_top_ten'
            END,
            CASE WHEN status <> 'completed' THEN 'not_completed' WHEN category IS NULL THEN 'no_category' END,
            CASE WHEN region IS NULL THEN 'no_region' END
        ]) AS reason
    FROM enrich_orders
)
SELECT report, coalesce(reason, 'included') AS outcome, count(*) AS num_rows, coalesce(sum(amount), 0) AS total_amount
FROM judged
GROUP BY ALL

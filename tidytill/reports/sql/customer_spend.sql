-- Every named customer with a completed order, ranked.
-- uses: enrich_orders, latest_date
SELECT
    customer_id,
    name,
    region,
    coalesce(sum(amount::DECIMAL(38, 8)), 0)::DOUBLE AS total_spend,
    NOT coalesce(max(order_date) >= (FROM latest_date) - 90, false) AS churned,
    row_number() OVER (ORDER BY round(total_spend, 4) DESC, customer_id) AS spend_rank
FROM enrich_orders
WHERE status = 'completed' AND name IS NOT NULL
GROUP BY customer_id, name, region

-- uses: customer_spend
SELECT
    region,
    (row_number() OVER (PARTITION BY region ORDER BY spend_rank))::INTEGER AS region_rank,
    customer_id, name, total_spend, churned
FROM customer_spend
QUALIFY region_rank <= 10

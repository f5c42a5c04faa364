-- uses: upsert_orders, clean_customers, catalog_rows
WITH spend AS (
    SELECT
        customer_id, name, region,
        coalesce(sum(amount::DECIMAL(38, 8)), 0)::DOUBLE AS total_spend,
        NOT coalesce(max(order_date) >= (SELECT max(order_date) - 90 FROM upsert_orders), false) AS churned
    FROM upsert_orders
    JOIN clean_customers USING (customer_id)
    LEFT JOIN catalog_rows ON product = product_name
    WHERE status = 'completed' AND name IS NOT NULL
    GROUP BY customer_id, name, region
)
SELECT (row_number() OVER (ORDER BY round(total_spend, 4) DESC, customer_id))::INTEGER AS spend_rank, *
FROM spend
QUALIFY spend_rank <= 10

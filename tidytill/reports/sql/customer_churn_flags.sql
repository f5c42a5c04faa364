-- uses: clean_customers, purchases, latest_date
SELECT
    customer_id,
    region,
    max(order_date) AS last_completed_date,
    ((FROM latest_date) - max(order_date))::INTEGER AS days_inactive,
    coalesce((FROM latest_date) - max(order_date) > 90, true) AS churned
FROM clean_customers
LEFT JOIN purchases USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, region

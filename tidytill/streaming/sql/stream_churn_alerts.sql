-- uses: clean_orders, stream_clean_orders
WITH purchase_days AS (
    SELECT DISTINCT customer_id, order_date
    FROM (FROM clean_orders UNION ALL BY NAME FROM stream_clean_orders)
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
followed AS (
    SELECT
        customer_id,
        order_date AS last_purchase_date,
        order_date + 91 AS churn_date,
        lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS returned_date
    FROM purchase_days
)
FROM followed
WHERE coalesce(returned_date - last_purchase_date > 90, true)
    AND churn_date > (SELECT max(order_date) FROM clean_orders)
    AND churn_date <= (SELECT max(order_date) FROM stream_clean_orders)

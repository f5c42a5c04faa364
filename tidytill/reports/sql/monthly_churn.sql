-- Looks up the state of every customer at every month end.
-- uses: purchases
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)))
        AS month_end
    FROM purchases
),
states AS (
    SELECT
        month_end,
        month_end - max(order_date) <= 90 AS is_active,
        lag(month_end - max(order_date) <= 90) OVER (PARTITION BY customer_id ORDER BY month_end) AS was_active
    FROM month_ends
    JOIN purchases ON order_date <= month_end
    GROUP BY month_end, customer_id
)
SELECT
    month_end,
    count(*) FILTER (is_active) AS active_customers,
    count(*) FILTER (NOT is_active) AS churned_customers,
    count(*) FILTER (was_active IS NULL) AS new_customers,
    count(*) FILTER (was_active AND NOT is_active) AS newly_churned,
    count(*) FILTER (is_active AND NOT was_active) AS reactivated
FROM states
GROUP BY month_end

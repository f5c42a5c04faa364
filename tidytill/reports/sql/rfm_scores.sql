-- uses: purchases, latest_date
WITH profiles AS (
    SELECT
        customer_id,
        ((FROM latest_date) - max(order_date))::INTEGER AS recency_days,
        count(*) AS frequency,
        coalesce(sum(amount::DECIMAL(38, 8)), 0)::DOUBLE AS total_spend
    FROM purchases
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY round(total_spend, 4)) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM profiles

-- uses: clean_customers, purchases
WITH members AS (
    SELECT
        customer_id,
        signup_date,
        strftime(signup_date, '%Y-%m') AS signup_month,
        count(*) OVER (PARTITION BY signup_month) AS cohort_size
    FROM clean_customers
    WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
)
SELECT
    signup_month,
    date_diff('month', signup_date, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention,
    coalesce(sum(amount::DECIMAL(38, 8)), 0)::DOUBLE AS total_revenue
FROM members
JOIN purchases USING (customer_id)
WHERE order_year_month >= signup_month
GROUP BY signup_month, months_since, cohort_size

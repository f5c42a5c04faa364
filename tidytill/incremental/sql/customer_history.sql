-- uses: customer_records
WITH daily AS (
    FROM customer_records
    WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, signup_date ORDER BY signup_at DESC, name, email, region) = 1
)
SELECT
    customer_id,
    (row_number() OVER in_time)::INTEGER AS version_no,
    name, email, region,
    signup_date AS valid_from,
    lead(signup_date) OVER in_time AS valid_to,
    lead(signup_date) OVER in_time IS NULL AS is_current
FROM daily
WINDOW in_time AS (PARTITION BY customer_id ORDER BY signup_date)

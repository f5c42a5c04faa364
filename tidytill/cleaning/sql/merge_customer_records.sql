-- uses: customer_records
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY signup_at DESC NULLS LAST, name, email, region) AS place
    FROM customer_records
    WHERE message_id IS NULL AND customer_id IS NOT NULL
)
SELECT
    customer_id,
    first(name ORDER BY name IS NULL, place) AS name,
    first(email ORDER BY NOT is_valid_email, email IS NULL, place) AS email,
    first(region ORDER BY region = 'Unknown', place) AS region,
    bool_or(is_valid_email) AS is_valid_email,
    min(signup_date) AS first_signup,
    max(signup_date) AS last_signup,
    count(*) AS num_records
FROM ranked
GROUP BY customer_id

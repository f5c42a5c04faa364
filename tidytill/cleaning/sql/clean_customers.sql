-- uses: customer_records
SELECT customer_id, name, email, region, signup_date, is_valid_email
FROM customer_records
WHERE message_id IS NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY signup_at DESC NULLS LAST, name, email, region) = 1

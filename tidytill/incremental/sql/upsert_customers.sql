-- uses: customer_records, clean_customers
WITH merged AS (
    SELECT customer_id, name, email, region, signup_date, is_valid_email
    FROM customer_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY signup_at DESC NULLS LAST, name, email, region) = 1
)
SELECT
    merged.*,
    CASE
        WHEN exported.region IS NULL THEN 'inserted'
        WHEN merged IS NOT DISTINCT FROM exported THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM merged
LEFT JOIN clean_customers AS exported ON merged.customer_id IS NOT DISTINCT FROM exported.customer_id

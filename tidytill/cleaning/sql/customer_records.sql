-- Every customer row of the export and the feed, standardised. Exported rows have no message_id.
-- uses: missing_tokens, whitespace, date_readings
WITH present AS (
    SELECT
        message_id,
        sent_at,
        CASE WHEN customer_id NOT IN (FROM missing_tokens) THEN customer_id END AS customer_id,
        CASE WHEN name NOT IN (FROM missing_tokens) THEN nullif(trim(name, (FROM whitespace)), '') END AS name,
        CASE WHEN email NOT IN (FROM missing_tokens) THEN nullif(lower(trim(email, (FROM whitespace))), '') END
            AS email,
        CASE WHEN region NOT IN (FROM missing_tokens) THEN nullif(trim(region, (FROM whitespace)), '') END AS region,
        CASE WHEN signup_date NOT IN (FROM missing_tokens) THEN signup_date END AS date_text
    FROM (FROM raw_customers UNION ALL BY NAME FROM customer_feed)
)
SELECT
    present.* REPLACE (coalesce(region, 'Unknown') AS region),
    signup_at,
    signup_at::DATE AS signup_date,
    coalesce(len(split(email, '@')) = 2 AND email LIKE '_%@_%._%', false) AS is_valid_email
FROM present
LEFT JOIN date_readings USING (date_text)

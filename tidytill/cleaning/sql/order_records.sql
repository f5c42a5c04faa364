-- Every order row of the export and the feed, standardised but not filled. Exported rows have no message_id.
-- uses: missing_tokens, whitespace, date_readings
WITH present AS (
    SELECT
        message_id,
        sent_at,
        CASE WHEN order_id NOT IN (FROM missing_tokens) THEN order_id END AS order_id,
        CASE WHEN customer_id NOT IN (FROM missing_tokens) THEN customer_id END AS customer_id,
        CASE WHEN product NOT IN (FROM missing_tokens) THEN product END AS product,
        CASE WHEN isfinite(amount) THEN amount END AS known_amount,
        CASE WHEN order_date NOT IN (FROM missing_tokens) THEN order_date END AS date_text,
        CASE WHEN status NOT IN (FROM missing_tokens) THEN nullif(lower(trim(status, (FROM whitespace))), '') END
            AS spelling
    FROM (FROM raw_orders UNION ALL BY NAME FROM order_feed)
)
SELECT
    present.*,
    order_id IS NULL AND customer_id IS NULL AS is_keyless,
    order_day AS order_date,
    strftime(order_day, '%Y-%m') AS order_year_month,
    date_form,
    CASE
        WHEN spelling IN ('done', 'complete', 'completed') THEN 'completed'
        WHEN spelling IN ('canceled', 'cancelled') THEN 'cancelled'
        WHEN spelling = 'refunded' THEN 'refunded'
        ELSE 'pending'
    END AS status,
    status = 'pending' AND spelling IS DISTINCT FROM 'pending' AS defaulted
FROM present
LEFT JOIN date_readings USING (date_text)

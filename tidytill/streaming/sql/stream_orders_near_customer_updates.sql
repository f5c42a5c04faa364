-- uses: order_records, customer_records
SELECT DISTINCT
    placed.message_id AS order_message_id,
    changed.message_id AS customer_message_id,
    customer_id, order_id, status, region, is_valid_email,
    (epoch_us(placed.sent_at) - epoch_us(changed.sent_at)) / 1e6 AS gap_seconds
FROM (FROM order_records WHERE message_id IS NOT NULL) AS placed
JOIN (FROM customer_records WHERE message_id IS NOT NULL) AS changed USING (customer_id)
WHERE abs(gap_seconds) <= 24 * 60 * 60

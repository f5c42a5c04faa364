-- The latest message of each order id, and every message without one.
-- uses: stream_clean_orders
SELECT * EXCLUDE (message_id, sent_at)
FROM stream_clean_orders
QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, message_id DESC) = 1

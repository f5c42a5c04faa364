-- uses: order_records
WITH messages AS (
    SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY sent_at, message_id) AS status_before
    FROM (SELECT DISTINCT message_id, order_id, status, sent_at FROM order_records)
    WHERE message_id IS NOT NULL AND order_id IS NOT NULL
)
SELECT
    order_id,
    count(*) AS num_messages,
    first(status ORDER BY sent_at, message_id) AS first_status,
    last(status ORDER BY sent_at, message_id) AS current_status,
    count(*) FILTER (status <> status_before) AS status_changes,
    min(sent_at) AS first_sent_at,
    min(sent_at) FILTER (status = 'completed') AS completed_at
FROM messages
GROUP BY order_id

-- uses: order_records
SELECT date_text, order_date, coalesce(date_form, 'unreadable') AS date_form, count(*) AS num_rows
FROM order_records
WHERE message_id IS NULL AND date_text IS NOT NULL
GROUP BY ALL

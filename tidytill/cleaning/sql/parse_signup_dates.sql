-- uses: customer_records
SELECT date_text, signup_date, strftime(signup_at, '%H:%M:%S') AS signup_time, count(*) AS num_rows
FROM customer_records
WHERE message_id IS NULL AND date_text IS NOT NULL
GROUP BY ALL

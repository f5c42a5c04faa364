-- uses: order_records
SELECT
    sent_day,
    count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (is_keyless) AS keyless,
    count(DISTINCT message_id) FILTER (known_amount IS NULL) AS missing_amounts,
    count(DISTINCT message_id) FILTER (order_date IS NULL) AS bad_dates,
    count(DISTINCT message_id) FILTER (order_year_month < strftime(sent_day, '%Y-%m')) AS back_dated
FROM (SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_day FROM order_records WHERE message_id IS NOT NULL)
GROUP BY sent_day

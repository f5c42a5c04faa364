-- uses: order_records
SELECT
    product,
    count(known_amount) AS known_amounts,
    count(*) - count(known_amount) AS missing_amounts,
    median(known_amount) AS median_amount
FROM order_records
WHERE message_id IS NULL AND NOT is_keyless AND product IS NOT NULL
GROUP BY product

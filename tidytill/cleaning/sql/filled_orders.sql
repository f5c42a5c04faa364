-- The kept rows of the export with their filled amounts and their values as given.
-- uses: order_records, product_median_amounts
SELECT order_records.*, coalesce(known_amount, median_amount) AS amount
FROM order_records
LEFT JOIN product_median_amounts USING (product)
WHERE message_id IS NULL AND NOT is_keyless

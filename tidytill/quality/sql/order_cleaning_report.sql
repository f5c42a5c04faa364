-- uses: filled_orders
SELECT
    (SELECT count(*) FROM raw_orders) AS rows_before,
    (SELECT count(*) FROM raw_orders) - count(*) AS dropped_keyless,
    count(*) - count(known_amount) AS amounts_missing,
    count(amount) - count(known_amount) AS amounts_filled,
    count(*) AS rows_after
FROM filled_orders

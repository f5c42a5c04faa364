-- uses: catalog_rows, filled_orders
WITH prices AS (
    SELECT product_name AS product, unit_price, round(unit_price * 100)::BIGINT AS price
    FROM catalog_rows
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY product_id) = 1
)
SELECT
    product,
    unit_price,
    count(*) FILTER (paid > 0 AND paid % price = 0) AS list_price_rows,
    coalesce(sum(paid // price) FILTER (paid > 0 AND paid % price = 0), 0)::BIGINT AS list_price_units,
    count(*) FILTER (paid <= 0) AS not_positive_rows,
    count(*) - list_price_rows - not_positive_rows AS off_price_rows
FROM (SELECT product, round(known_amount * 100)::BIGINT AS paid FROM filled_orders WHERE known_amount IS NOT NULL)
JOIN prices USING (product)
WHERE price >= 1
GROUP BY product, unit_price

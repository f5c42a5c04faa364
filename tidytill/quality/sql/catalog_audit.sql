-- uses: catalog_rows, clean_orders
WITH counted AS (
    SELECT
        *,
        (SELECT count(*) FROM catalog_rows AS other WHERE other.product_name = listed.product_name) AS listings,
        (SELECT count(*) FROM clean_orders WHERE product = product_name) AS matched_rows
    FROM catalog_rows AS listed
)
SELECT
    product_id, product_name, listings, matched_rows,
    CASE
        WHEN product_name IS NULL THEN 'no_name'
        WHEN listings > 1 THEN 'repeated_name'
        WHEN category IS NULL THEN 'no_category'
        WHEN coalesce(unit_price, 0) <= 0 THEN 'no_price'
        WHEN matched_rows = 0 THEN 'never_ordered'
        ELSE 'ok'
    END AS finding
FROM counted

-- The catalogue with missing values as nulls.
-- uses: missing_tokens
SELECT
    product_id,
    CASE WHEN product_name NOT IN (FROM missing_tokens) THEN product_name END AS product_name,
    CASE WHEN category NOT IN (FROM missing_tokens) THEN category END AS category,
    CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price
FROM raw_products

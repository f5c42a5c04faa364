-- Each table gets one further row that is neither raw nor clean, so that an empty table is listed too.
-- uses: missing_tokens, clean_customers, clean_orders
WITH cells AS (
    SELECT 'customers' AS table_name, kind,
        unnest(['customer_id', 'name', 'email', 'region', 'signup_date']) AS column_name,
        unnest([customer_id, name, email, region, signup_date]) AS cell
    FROM (
        SELECT *, 'raw' AS kind FROM raw_customers
        UNION ALL BY NAME SELECT *, 'clean' AS kind FROM clean_customers
        UNION ALL BY NAME SELECT 'neither' AS kind
    )
    UNION ALL
    SELECT 'orders', kind,
        unnest(['order_id', 'customer_id', 'product', 'amount', 'order_date', 'status']),
        unnest([order_id, customer_id, product, if(isfinite(amount), amount::VARCHAR, NULL), order_date, status])
    FROM (
        SELECT *, 'raw' AS kind FROM raw_orders
        UNION ALL BY NAME SELECT *, 'clean' AS kind FROM clean_orders
        UNION ALL BY NAME SELECT 'neither' AS kind
    )
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (kind = 'raw' AND (cell IS NULL OR cell IN (FROM missing_tokens))) AS nulls_before,
    count(*) FILTER (kind = 'clean' AND cell IS NULL) AS nulls_after
FROM cells
GROUP BY table_name, column_name

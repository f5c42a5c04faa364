-- uses: clean_orders, clean_customers
WITH unknown_ids AS (
    SELECT
        customer_id,
        count(*) AS num_rows,
        coalesce(sum(amount) FILTER (status = 'completed'), 0) AS completed_revenue,
        lower(trim(customer_id, (FROM whitespace))) AS folded_id
    FROM clean_orders
    ANTI JOIN clean_customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
known_ids AS (
    SELECT customer_id AS matched_id, lower(trim(customer_id, (FROM whitespace))) AS folded_id FROM clean_customers
)
SELECT customer_id, num_rows, completed_revenue, matched_id
FROM unknown_ids
LEFT JOIN known_ids USING (folded_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY length(matched_id), matched_id) = 1

-- uses: customer_records
WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, CASE WHEN is_valid_email THEN email END AS email
    FROM customer_records
    WHERE message_id IS NULL AND customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM holders AS a JOIN holders AS b USING (email)
),
reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM holders
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON here = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id

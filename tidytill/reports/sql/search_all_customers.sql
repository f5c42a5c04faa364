-- uses: clean_customers
WITH tried AS (
    SELECT
        *,
        coalesce(contains(lower(name), lower(search_text)), false) AS in_name,
        contains(lower(region), lower(search_text)) AS in_region
    FROM (SELECT *, unnest(['MAR', 'île', 'ËBREK', 'k, ']) AS search_text FROM clean_customers)
)
SELECT
    search_text, customer_id, name, region,
    CASE WHEN in_name AND in_region THEN 'both' WHEN in_name THEN 'name' ELSE 'region' END AS matched_in
FROM tried
WHERE in_name OR in_region

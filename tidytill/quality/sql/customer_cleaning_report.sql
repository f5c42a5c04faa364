-- uses: clean_customers
SELECT
    (SELECT count(*) FROM raw_customers) AS rows_before,
    count(*) AS rows_after,
    (SELECT count(*) FROM raw_customers) - count(*) AS duplicates_removed,
    count(*) FILTER (NOT is_valid_email) AS invalid_emails
FROM clean_customers

-- uses: customer_records, clean_customers
SELECT
    customer_id,
    count(*) AS num_rows,
    count(DISTINCT record.name) AS distinct_names,
    count(DISTINCT record.email) AS distinct_emails,
    count(DISTINCT record.region) FILTER (record.region <> 'Unknown') AS distinct_regions,
    bool_or(record.is_valid_email AND NOT winner.is_valid_email) AS lost_valid_email,
    bool_or(record.region <> 'Unknown' AND winner.region = 'Unknown') AS lost_region
FROM customer_records AS record
JOIN clean_customers AS winner USING (customer_id)
WHERE message_id IS NULL
GROUP BY customer_id
HAVING count(*) > 1

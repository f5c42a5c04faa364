-- uses: clean_customers
SELECT
    CASE WHEN len(parts) = 2 THEN parts[2] END AS email_domain,
    CASE
        WHEN email IS NULL THEN 'missing'
        WHEN len(parts) = 1 THEN 'no_at'
        WHEN len(parts) > 2 THEN 'many_at'
        WHEN parts[1] = '' THEN 'no_local'
        WHEN parts[2] NOT LIKE '_%._%' THEN 'bad_domain'
        ELSE 'valid'
    END AS verdict,
    count(*) AS num_customers
FROM (SELECT email, split(email, '@') AS parts FROM clean_customers)
GROUP BY ALL

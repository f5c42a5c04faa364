-- Every date text of the exports and feeds, as a signup and as an order date: all forms are tried.
-- uses: whitespace
WITH texts AS (
    SELECT signup_date AS date_text FROM raw_customers
    UNION SELECT signup_date FROM customer_feed
    UNION SELECT order_date FROM raw_orders
    UNION SELECT order_date FROM order_feed
),
forms (signup_rank, order_rank, date_form, shape) AS (
    VALUES
        (1, 1, 'iso', '\d{4}-\d\d?-\d\d?'),
        (2, 4, 'fallback', '\d\d?-[A-Za-z]{3}-\d{4}'),
        (3, 5, 'fallback', '\d\d?/\d\d?/\d{4}'),
        (4, 2, 'day_first', '\d\d?/\d\d?/\d{4}'),
        (5, 3, 'month_first', '\d\d?-\d\d?-\d{4}'),
        (6, 6, 'fallback', '\d\d?-\d\d?-\d{4}'),
        (7, 7, 'fallback', '\d{4}/\d\d?/\d\d?'),
        (8, 8, 'fallback', '\d{8}'),
        (9, 9, 'fallback', '[A-Za-z]{3} \d\d?, \d{4}'),
        (10, 10, 'fallback', '[A-Za-z]+ \d\d?, \d{4}'),
        (11, 11, 'fallback', '\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?')
),
attempts AS (
    SELECT
        date_text, signup_rank, order_rank, date_form,
        CASE signup_rank
            WHEN 1 THEN try_strptime(stripped, '%Y-%m-%d')
            WHEN 2 THEN try_strptime(stripped, '%d-%b-%Y')
            WHEN 3 THEN try_strptime(stripped, '%m/%d/%Y')
            WHEN 4 THEN try_strptime(stripped, '%d/%m/%Y')
            WHEN 5 THEN try_strptime(stripped, '%m-%d-%Y')
            WHEN 6 THEN try_strptime(stripped, '%d-%m-%Y')
            WHEN 7 THEN try_strptime(stripped, '%Y/%m/%d')
            WHEN 8 THEN try_strptime(stripped, '%Y%m%d')
            WHEN 9 THEN try_strptime(stripped, '%b %d, %Y')
            WHEN 10 THEN try_strptime(stripped, '%B %d, %Y')
            WHEN 11 THEN try_strptime(replace(stripped, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        END AS moment
    FROM (SELECT date_text, trim(date_text, (FROM whitespace)) AS stripped FROM texts)
    JOIN forms ON regexp_full_match(stripped, shape)
)
SELECT
    date_text,
    arg_min(moment, signup_rank) AS signup_at,
    arg_min(moment, order_rank)::DATE AS order_day,
    arg_min(date_form, order_rank) AS date_form
FROM attempts
WHERE year(moment) BETWEEN 1678 AND 2261
GROUP BY date_text

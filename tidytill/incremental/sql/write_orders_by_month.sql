-- uses: clean_orders
SELECT
    order_year_month,
    count(*) AS num_rows,
    count(*) FILTER (status = 'completed') AS completed_rows,
    coalesce(sum(amount), 0) AS total_amount
FROM clean_orders
GROUP BY ALL

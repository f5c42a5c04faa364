-- uses: enrich_orders
SELECT
    category,
    order_year_month,
    count(*) FILTER (status = 'completed') AS completed_rows,
    count(*) FILTER (status = 'pending') AS pending_rows,
    count(*) FILTER (status = 'cancelled') AS cancelled_rows,
    count(*) FILTER (status = 'refunded') AS refunded_rows,
    (cancelled_rows + refunded_rows) / count(*) AS lost_share,
    coalesce(sum(amount) FILTER (status IN ('cancelled', 'refunded')), 0) AS lost_amount
FROM enrich_orders
WHERE category IS NOT NULL AND order_date IS NOT NULL
GROUP BY category, order_year_month

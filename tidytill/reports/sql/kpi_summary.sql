-- uses: clean_orders, clean_customers, monthly_revenue
SELECT
    (SELECT count(*) FROM clean_orders) AS total_orders,
    (SELECT count(*) FROM clean_customers) AS total_customers,
    coalesce(sum(total_revenue), 0) AS total_revenue,
    count(*) AS active_months
FROM monthly_revenue

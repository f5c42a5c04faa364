-- uses: current_feed_orders, clean_customers
SELECT
    region,
    count(order_id) AS num_orders,
    coalesce(sum(amount), 0) AS total_revenue,
    count(DISTINCT customer_id) AS num_customers,
    total_revenue / num_customers AS avg_revenue_per_customer
FROM current_feed_orders
JOIN clean_customers USING (customer_id)
GROUP BY region

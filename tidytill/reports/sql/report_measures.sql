-- The four standard reports with one row per report row and measure.
-- uses: monthly_revenue, top_customers, category_performance, regional_analysis
SELECT 'monthly_revenue' AS report, order_year_month AS row_key, 'total_revenue' AS measure,
    total_revenue AS measure_value
FROM monthly_revenue
UNION ALL
SELECT 'top_customers', customer_id, unnest(['total_spend', 'churned']), unnest([total_spend, churned::DOUBLE])
FROM top_customers
UNION ALL
SELECT 'category_performance', category, unnest(['total_revenue', 'avg_order_value', 'num_orders']),
    unnest([total_revenue, avg_order_value, num_orders])
FROM category_performance
UNION ALL
SELECT 'regional_analysis', region,
    unnest(['num_orders', 'total_revenue', 'num_customers', 'avg_revenue_per_customer']),
    unnest([num_orders, total_revenue, num_customers, avg_revenue_per_customer])
FROM regional_analysis

-- uses: monthly_revenue
SELECT 'between' AS range_name, * FROM monthly_revenue WHERE order_year_month BETWEEN '2024-03' AND '2025-02'
UNION ALL
SELECT 'from', * FROM monthly_revenue WHERE order_year_month >= '2025-07'
UNION ALL
SELECT 'until', * FROM monthly_revenue WHERE order_year_month <= '2023-04'

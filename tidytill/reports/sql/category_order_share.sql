-- uses: category_totals
SELECT
    category,
    num_orders,
    num_orders / nullif(sum(num_orders) OVER (), 0) AS order_share,
    revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM category_totals

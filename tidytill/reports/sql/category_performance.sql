-- uses: category_totals
SELECT
    category,
    round_even(revenue * 100, 0) / 100 AS total_revenue,
    round_even(revenue / nullif(num_amounts, 0) * 100, 0) / 100 AS avg_order_value,
    num_orders
FROM category_totals

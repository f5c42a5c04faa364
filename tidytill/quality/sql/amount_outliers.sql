-- uses: filled_orders, product_median_amounts
SELECT
    order_id, customer_id, product, amount, median_amount,
    0.6745 * (amount - median_amount) / nullif(median(abs(amount - median_amount)) OVER (PARTITION BY product), 0)
        AS score
FROM filled_orders
JOIN product_median_amounts USING (product)
WHERE known_amount IS NOT NULL
QUALIFY abs(score) > 3.5

-- uses: clean_orders, current_feed_orders
SELECT *, 'export' AS origin FROM clean_orders ANTI JOIN current_feed_orders USING (order_id)
UNION ALL
SELECT *, 'replaced' FROM current_feed_orders SEMI JOIN clean_orders USING (order_id)
UNION ALL
SELECT *, 'inserted' FROM current_feed_orders ANTI JOIN clean_orders USING (order_id)

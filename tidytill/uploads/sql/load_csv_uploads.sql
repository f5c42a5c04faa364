-- The standard reports, with the uploaded records standing in for the exports.
-- uses: read_customer_csv as raw_customers, read_order_csv as raw_orders, report_measures
FROM report_measures

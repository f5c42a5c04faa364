-- uses: top_customers
SELECT row_number() OVER (ORDER BY round(total_spend, 4) DESC, customer_id) AS row_position, *
FROM top_customers
WHERE contains(lower(name), 'mar') OR contains(lower(region), 'mar')

-- uses: customer_spend
SELECT customer_id, name, region, total_spend, churned FROM customer_spend WHERE spend_rank <= 10

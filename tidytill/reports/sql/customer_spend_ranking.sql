-- uses: customer_spend
SELECT
    customer_id,
    total_spend,
    spend_rank,
    sum(total_spend) OVER (ORDER BY spend_rank) / nullif(sum(total_spend) OVER (), 0) AS running_share
FROM customer_spend

-- Dense rank of user groups by total spend, highest first, NULL totals first.
WITH totals AS (
  SELECT user_id, CAST(SUM(transaction_amount) AS DECIMAL(20,2)) AS total_spend
  FROM payments GROUP BY user_id
)
SELECT user_id, total_spend,
       CAST(DENSE_RANK() OVER (ORDER BY total_spend DESC NULLS FIRST) AS BIGINT) AS whale_rank
FROM totals

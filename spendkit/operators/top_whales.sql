-- Users ranked 100 or better by total spend (rank over all groups, NULL totals first).
WITH s AS (
  SELECT user_id, CAST(SUM(transaction_amount) AS DECIMAL(20,2)) AS total_spend, COUNT(*) AS n_transactions
  FROM payments GROUP BY user_id
),
r AS (SELECT *, CAST(DENSE_RANK() OVER (ORDER BY total_spend DESC NULLS FIRST) AS BIGINT) AS whale_rank FROM s)
SELECT user_id, total_spend, whale_rank, n_transactions
FROM r WHERE user_id IS NOT NULL AND total_spend IS NOT NULL AND whale_rank <= 100

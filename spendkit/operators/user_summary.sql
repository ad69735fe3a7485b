-- Largest, smallest and exact mean amount per user over 2025-01-01 .. 2025-06-30, both days whole.
SELECT user_id,
       CAST(MAX(transaction_amount) AS DOUBLE) AS max_transaction,
       CAST(MIN(transaction_amount) AS DOUBLE) AS min_transaction,
       CAST(SUM(transaction_amount) AS DOUBLE) / COUNT(transaction_amount) AS mean_transaction
FROM payments
WHERE user_id IS NOT NULL
  AND timestamp IS NOT NULL
  AND CAST(timestamp AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY user_id
HAVING COUNT(transaction_amount) > 0

-- Groups of one user's rows at exactly the same instant, with their sorted ids.
SELECT user_id, timestamp, COUNT(*) AS n,
       list_sort(list(transaction_id)) AS transaction_ids,
       COUNT(DISTINCT (product_id, transaction_amount)) = 1 AS same_payload
FROM payments
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY user_id, timestamp
HAVING COUNT(*) >= 2

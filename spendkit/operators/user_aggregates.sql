-- Count, exact total, mean and population standard deviation per user group.
SELECT user_id,
       COUNT(*) AS n_transactions,
       CAST(SUM(transaction_amount) AS DECIMAL(20,2)) AS total_spend,
       CAST(SUM(transaction_amount) AS DOUBLE) / NULLIF(COUNT(transaction_amount), 0) AS avg_spend,
       COALESCE(STDDEV_POP(transaction_amount), 0) AS spend_stddev
FROM payments
GROUP BY user_id

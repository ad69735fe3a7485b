-- Exact total and row count per user and active wall-clock date.
SELECT user_id, CAST(timestamp AS DATE) AS spend_date,
       CAST(COALESCE(SUM(transaction_amount), 0) AS DECIMAL(20,2)) AS daily_total,
       COUNT(*) AS n
FROM payments
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY user_id, CAST(timestamp AS DATE)

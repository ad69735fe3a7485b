-- Population standard deviation over the exact mean, rounded half away from zero to 2 places.
WITH s AS (
  SELECT user_id,
         COALESCE(STDDEV_POP(transaction_amount), 0) AS sd,
         CAST(SUM(transaction_amount) AS DOUBLE) / NULLIF(COUNT(transaction_amount), 0) AS mean
  FROM payments WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id,
       CAST(ROUND(CAST(CASE WHEN mean = 0 THEN 0 ELSE sd / mean END AS DECIMAL(28,10)), 2) AS DOUBLE) AS volatility
FROM s

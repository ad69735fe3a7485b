-- Users with a true shortest gap under 1 minute (automated) or volatility of at least 1.00 (erratic).
WITH g AS (
  SELECT user_id,
         date_diff('microsecond', LAG(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp), timestamp) AS gap_us
  FROM payments WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
m AS (SELECT user_id, MIN(gap_us) / 60000000.0 AS shortest_gap_mins FROM g GROUP BY user_id),
s AS (
  SELECT user_id, COALESCE(STDDEV_POP(transaction_amount), 0) AS sd,
         CAST(SUM(transaction_amount) AS DOUBLE) / NULLIF(COUNT(transaction_amount), 0) AS mean
  FROM payments WHERE user_id IS NOT NULL GROUP BY user_id
),
v AS (
  SELECT s.user_id, m.shortest_gap_mins,
         CAST(ROUND(CAST(CASE WHEN mean = 0 THEN 0 ELSE sd / mean END AS DECIMAL(28,10)), 2) AS DOUBLE) AS volatility
  FROM s LEFT JOIN m USING (user_id)
)
SELECT user_id,
       COALESCE(shortest_gap_mins < 1.0, false) AS automated,
       COALESCE(volatility >= 1.0, false) AS erratic,
       shortest_gap_mins, volatility
FROM v
WHERE COALESCE(shortest_gap_mins < 1.0, false) OR COALESCE(volatility >= 1.0, false)

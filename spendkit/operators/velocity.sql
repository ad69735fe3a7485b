-- True shortest gap (minutes, unrounded) and largest amount per user.
WITH g AS (
  SELECT user_id,
         date_diff('microsecond', LAG(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp), timestamp) AS gap_us
  FROM payments WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
m AS (SELECT user_id, MIN(gap_us) AS gap_us FROM g GROUP BY user_id),
a AS (SELECT user_id, CAST(MAX(transaction_amount) AS DOUBLE) AS max_amount
      FROM payments WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT a.user_id, m.gap_us / 60000000.0 AS shortest_gap_mins, a.max_amount
FROM a LEFT JOIN m USING (user_id)

-- Rank over all user groups first, then per-user volatility, totals and the rounded shortest gap.
WITH agg AS (
  SELECT user_id,
         SUM(transaction_amount) AS total,
         COUNT(transaction_amount) AS n,
         COALESCE(STDDEV_POP(transaction_amount), 0) AS sd,
         MAX(transaction_amount) AS mx
  FROM payments GROUP BY user_id
),
ranked AS (SELECT *, DENSE_RANK() OVER (ORDER BY total DESC NULLS FIRST) AS rk FROM agg),
g AS (
  SELECT user_id,
         date_diff('microsecond', LAG(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp), timestamp) AS gap_us
  FROM payments WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
),
m AS (SELECT user_id, MIN(gap_us) AS gap_us FROM g GROUP BY user_id)
SELECT r.user_id,
       CAST(r.rk AS BIGINT) AS global_whale_rank,
       CAST(ROUND(CAST(CASE WHEN CAST(r.total AS DOUBLE) / NULLIF(r.n, 0) = 0 THEN 0
                            ELSE r.sd / (CAST(r.total AS DOUBLE) / NULLIF(r.n, 0)) END AS DECIMAL(28,10)), 2) AS DOUBLE)
         AS spending_volatility_index,
       CAST(r.total AS DOUBLE) AS total_lifetime_spend,
       CAST(r.mx AS DOUBLE) AS max_single_transaction_spike,
       CASE WHEN (m.gap_us + 300000) // 600000 = 0 THEN NULL
            ELSE ((m.gap_us + 300000) // 600000) / 100.0 END AS shortest_time_between_transactions_mins
FROM ranked r LEFT JOIN m USING (user_id)
WHERE r.user_id IS NOT NULL

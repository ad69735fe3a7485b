-- Each distinct summary request answered over its own date range: 400, 404 or 200 with values.
WITH r AS (
  SELECT DISTINCT request_id, user_id, start_date, end_date FROM api_requests WHERE route = 'summary'
),
a AS (
  SELECT r.request_id,
         MAX(p.transaction_amount) AS mx, MIN(p.transaction_amount) AS mn,
         SUM(p.transaction_amount) AS s, COUNT(p.transaction_amount) AS n
  FROM r JOIN payments p
    ON p.user_id = r.user_id AND p.timestamp IS NOT NULL
   AND CAST(p.timestamp AS DATE) BETWEEN r.start_date AND r.end_date
  GROUP BY r.request_id
)
SELECT r.request_id, r.user_id, r.start_date, r.end_date,
       CAST(CASE WHEN r.start_date > r.end_date THEN 400 WHEN COALESCE(a.n, 0) > 0 THEN 200 ELSE 404 END AS INTEGER) AS status,
       CASE WHEN r.start_date <= r.end_date AND a.n > 0 THEN CAST(a.mx AS DOUBLE) END AS max_transaction,
       CASE WHEN r.start_date <= r.end_date AND a.n > 0 THEN CAST(a.mn AS DOUBLE) END AS min_transaction,
       CASE WHEN r.start_date <= r.end_date AND a.n > 0 THEN CAST(a.s AS DOUBLE) / a.n END AS mean_transaction
FROM r LEFT JOIN a USING (request_id)

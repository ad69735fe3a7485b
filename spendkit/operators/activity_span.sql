-- First and last active date per user and the inclusive number of dates between.
SELECT user_id,
       MIN(CAST(timestamp AS DATE)) AS first_day,
       MAX(CAST(timestamp AS DATE)) AS last_day,
       CAST(date_diff('day', MIN(CAST(timestamp AS DATE)), MAX(CAST(timestamp AS DATE))) + 1 AS INTEGER) AS days
FROM payments
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY user_id

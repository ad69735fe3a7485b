-- Minutes since the same user's previous transaction, exact to the microsecond.
SELECT transaction_id, user_id, timestamp,
       date_diff('microsecond',
                 LAG(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, transaction_id),
                 timestamp) / 60000000.0 AS gap_mins
FROM payments
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL

-- Each payment as one unquoted CSV line: six fraction digits, two decimals, NULL as empty.
SELECT transaction_id,
       concat_ws(',',
         transaction_id,
         COALESCE(CAST(user_id AS VARCHAR), ''),
         COALESCE(CAST(product_id AS VARCHAR), ''),
         COALESCE(strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f'), ''),
         COALESCE(CAST(transaction_amount AS VARCHAR), '')) AS line
FROM payments

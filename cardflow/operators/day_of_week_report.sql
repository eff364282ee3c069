SELECT dayname(transaction_date) AS day_of_week, CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(COALESCE(SUM(CAST(nullif(amount_vnd, 'NaN'::DOUBLE) AS DECIMAL(24,4))), 0) AS DOUBLE) AS sum_amount
FROM txn_store
WHERE is_fraud = 'No' AND errors IS NULL AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY 1

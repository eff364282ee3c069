WITH r AS ({report})
SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, transaction_count DESC, merchant_name ASC) AS INT) AS "rank",
  merchant_name, transaction_count, sum_amount, fraud_rate, count_big_amount
FROM r
ORDER BY fraud_rate DESC, transaction_count DESC, merchant_name ASC
LIMIT {k}

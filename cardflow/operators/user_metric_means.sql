WITH m AS ({metrics})
SELECT CAST(count(*) AS BIGINT) AS user_count, avg(error_count) AS avg_error_count,
  avg(fraud_count) AS avg_fraud_count
FROM m

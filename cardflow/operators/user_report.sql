WITH m AS ({metrics})
SELECT "user", current_transactions_7d, current_transactions_7d >= 5 AS is_high_volume_7d,
  error_count > (SELECT avg(error_count) FROM m) AS error_beyond_avg,
  fraud_count > (SELECT avg(fraud_count) FROM m) AS fraud_beyond_avg
FROM m

WITH r AS ({rate})
SELECT 'data' AS store, "user", card, "year", "month", "day", "time", amount, use_chip, merchant_name,
  merchant_city, merchant_state, zip, mcc, errors, is_fraud, transaction_date, amount * (SELECT rate FROM r) AS amount_vnd
FROM txn_store
UNION ALL
SELECT 'fraud', "user", card, "year", "month", "day", "time", amount, use_chip, merchant_name,
  merchant_city, merchant_state, zip, mcc, errors, is_fraud, transaction_date, amount * (SELECT rate FROM r)
FROM fraud_store

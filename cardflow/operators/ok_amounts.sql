SELECT amount_vnd FROM txn_store
WHERE is_fraud = 'No' AND errors IS NULL AND amount_vnd IS NOT NULL AND NOT isnan(amount_vnd)
  AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}'

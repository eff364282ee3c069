SELECT f."user", CAST(count(*) AS BIGINT) AS fraud_count
FROM fraud_store f
WHERE f.is_fraud = 'Yes' AND f.transaction_date BETWEEN DATE '{start}' AND DATE '{end}'
  AND f."user" IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM txn_store t
    WHERE t."user" = f."user" AND t.is_fraud = 'No'
      AND t.transaction_date BETWEEN DATE '{start}' AND DATE '{end}')
GROUP BY f."user"

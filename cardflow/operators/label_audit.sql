SELECT is_fraud AS label, CAST(count(*) AS BIGINT) AS row_count,
  CASE is_fraud WHEN 'No' THEN 'data' WHEN 'Yes' THEN 'fraud' END AS store
FROM raw_card_txn GROUP BY is_fraud

SELECT 'data' AS store, *, count(*) AS copies FROM txn_store GROUP BY ALL
UNION ALL
SELECT 'fraud' AS store, *, count(*) AS copies FROM fraud_store GROUP BY ALL

WITH c AS (
  SELECT
    (SELECT count(*) FROM txn_store WHERE is_fraud = 'No'
       AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}') AS nf,
    (SELECT count(*) FROM txn_store WHERE is_fraud = 'No' AND errors IS NULL
       AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}') AS ok,
    (SELECT count(*) FROM fraud_store WHERE is_fraud = 'Yes'
       AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}') AS fr)
SELECT CAST(nf AS BIGINT) AS non_fraud_rows, CAST(ok AS BIGINT) AS ok_rows,
  CAST(fr AS BIGINT) AS fraud_rows, nf + fr > 0 AS publish
FROM c

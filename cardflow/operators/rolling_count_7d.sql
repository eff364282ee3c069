WITH nf AS (
  SELECT "user", transaction_date AS d, nullif(amount_vnd, 'NaN'::DOUBLE) AS amount_vnd FROM txn_store
  WHERE is_fraud = 'No' AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}' AND "user" IS NOT NULL),
days AS (SELECT DISTINCT "user", d FROM nf)
SELECT a."user", a.d AS transaction_date,
  CAST((SELECT count(b.amount_vnd) FROM nf b
        WHERE b."user" = a."user" AND b.d BETWEEN a.d - 6 AND a.d) AS BIGINT) AS transactions_in_7d
FROM days a

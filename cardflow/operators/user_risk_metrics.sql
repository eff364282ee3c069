WITH nf AS (
  SELECT "user", transaction_date AS d, nullif(amount_vnd, 'NaN'::DOUBLE) AS amount_vnd, errors FROM txn_store
  WHERE is_fraud = 'No' AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}' AND "user" IS NOT NULL),
fr AS (
  SELECT "user" FROM fraud_store
  WHERE is_fraud = 'Yes' AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}' AND "user" IS NOT NULL),
days AS (SELECT DISTINCT "user", d FROM nf),
win AS (
  SELECT a."user", a.d, count(b.amount_vnd) AS c
  FROM days a JOIN nf b ON a."user" = b."user" AND b.d BETWEEN a.d - 6 AND a.d
  GROUP BY a."user", a.d),
people AS (SELECT "user" FROM nf UNION SELECT "user" FROM fr)
SELECT p."user",
  CAST((SELECT count(errors) FROM nf WHERE nf."user" = p."user") AS BIGINT) AS error_count,
  CAST((SELECT count(*) FROM fr WHERE fr."user" = p."user") AS BIGINT) AS fraud_count,
  CAST(COALESCE((SELECT max(c) FROM win WHERE win."user" = p."user"), 0) AS BIGINT) AS current_transactions_7d
FROM people p

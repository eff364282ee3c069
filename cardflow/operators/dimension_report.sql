WITH ok AS (
  SELECT {key_expr} AS k, nullif(amount_vnd, 'NaN'::DOUBLE) AS amount_vnd FROM txn_store
  WHERE is_fraud = 'No' AND errors IS NULL
    AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}'),
fr AS (
  SELECT {key_expr} AS k, count(*) AS f FROM fraud_store
  WHERE is_fraud = 'Yes' AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY 1),
agg AS (
  SELECT k, count(*) AS tc,
    CAST(COALESCE(SUM(CAST(amount_vnd AS DECIMAL(24,4))), 0) AS DOUBLE) AS s,
    count(*) FILTER (WHERE amount_vnd > {threshold}) AS big
  FROM ok WHERE k IS NOT NULL GROUP BY k)
SELECT agg.k AS {key}, CAST(tc AS BIGINT) AS transaction_count{sum_column},
  CASE WHEN COALESCE(f, 0) = 0 THEN 0.0 ELSE f / (tc + f) * 100 END AS fraud_rate,
  CAST(big AS BIGINT) AS count_big_amount
FROM agg LEFT JOIN fr ON agg.k = fr.k

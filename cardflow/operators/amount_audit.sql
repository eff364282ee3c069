WITH t AS (
  SELECT amount AS amount_text,
    regexp_replace(replace(replace(amount, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS a
  FROM raw_card_txn)
SELECT amount_text,
  CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(a AS DOUBLE)) THEN TRY_CAST(a AS DOUBLE) END AS amount,
  CAST(count(*) AS BIGINT) AS row_count
FROM t GROUP BY amount_text, a

WITH r AS (
  SELECT NULLIF("user", '') AS "user", NULLIF(card, '') AS card,
    NULLIF("year", '') AS y, NULLIF("month", '') AS mo, NULLIF("day", '') AS d,
    NULLIF("time", '') AS "time",
    regexp_replace(replace(replace(NULLIF(amount, ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS a,
    NULLIF(use_chip, '') AS use_chip, NULLIF(merchant_name, '') AS merchant_name,
    NULLIF(merchant_city, '') AS merchant_city, NULLIF(merchant_state, '') AS merchant_state,
    NULLIF(zip, '') AS zip, NULLIF(mcc, '') AS mcc, NULLIF(errors, '') AS errors,
    NULLIF(is_fraud, '') AS is_fraud
  FROM raw_card_txn)
SELECT "user", card,
  CASE WHEN regexp_full_match(y, '\s*([+-]?[0-9]+)(\.0*)?\s*')
    THEN TRY_CAST(regexp_extract(y, '^\s*([+-]?[0-9]+)', 1) AS INT) END AS "year",
  CASE WHEN regexp_full_match(mo, '\s*([+-]?[0-9]+)(\.0*)?\s*')
    THEN TRY_CAST(regexp_extract(mo, '^\s*([+-]?[0-9]+)', 1) AS INT) END AS "month",
  CASE WHEN regexp_full_match(d, '\s*([+-]?[0-9]+)(\.0*)?\s*')
    THEN TRY_CAST(regexp_extract(d, '^\s*([+-]?[0-9]+)', 1) AS INT) END AS "day",
  "time",
  CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(a AS DOUBLE)) THEN TRY_CAST(a AS DOUBLE) END AS amount,
  use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, errors, is_fraud
FROM r

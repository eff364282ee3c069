WITH t AS (
  SELECT *,
    regexp_replace(replace(replace(NULLIF(amount, ''), '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS a_txt,
    CASE WHEN regexp_full_match("year", '\s*([+-]?[0-9]+)(\.0*)?\s*')
      THEN TRY_CAST(regexp_extract("year", '^\s*([+-]?[0-9]+)', 1) AS INT) END AS y,
    CASE WHEN regexp_full_match("month", '\s*([+-]?[0-9]+)(\.0*)?\s*')
      THEN TRY_CAST(regexp_extract("month", '^\s*([+-]?[0-9]+)', 1) AS INT) END AS mo,
    CASE WHEN regexp_full_match("day", '\s*([+-]?[0-9]+)(\.0*)?\s*')
      THEN TRY_CAST(regexp_extract("day", '^\s*([+-]?[0-9]+)', 1) AS INT) END AS d
  FROM raw_card_txn),
checks AS (
  SELECT *,
    list_filter([
      CASE WHEN (regexp_full_match(a_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(a_txt AS DOUBLE))) IS NOT TRUE THEN 'amount' END,
      CASE WHEN y IS NULL OR mo IS NULL OR d IS NULL OR y NOT BETWEEN 1 AND 9999
             OR TRY_CAST(printf('%04d-%02d-%02d', y, mo, d) AS DATE) IS NULL THEN 'date' END,
      CASE WHEN is_fraud IS NULL OR is_fraud NOT IN ('Yes', 'No') THEN 'label' END
    ], lambda p: p IS NOT NULL) AS problems
  FROM t)
SELECT "user", card, "year", "month", "day", "time", amount, use_chip, merchant_name, merchant_city,
  merchant_state, zip, mcc, errors, is_fraud, problems
FROM checks WHERE len(problems) > 0

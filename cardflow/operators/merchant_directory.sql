WITH cleaned AS (
  SELECT merchant_name, nullif(trim(nfc_normalize(merchant_city), ' '), '') AS city,
         nullif(merchant_state, '') AS state, nullif(zip, '') AS zip, nullif(mcc, '') AS mcc
  FROM raw_card_txn WHERE merchant_name <> ''
), places AS (
  SELECT merchant_name, lower(city) AS city_key, state, zip, count(*) AS n FROM cleaned GROUP BY ALL
), usual AS (
  SELECT * FROM places QUALIFY row_number() OVER (
    PARTITION BY merchant_name ORDER BY n DESC, city_key NULLS LAST, state NULLS LAST, zip NULLS LAST) = 1
), spellings AS (
  SELECT merchant_name, city, state, zip, count(*) AS n FROM cleaned GROUP BY ALL
), kinds AS (
  SELECT merchant_name, mcc FROM cleaned WHERE mcc IS NOT NULL GROUP BY merchant_name, mcc
  QUALIFY row_number() OVER (PARTITION BY merchant_name ORDER BY count(*) DESC, mcc) = 1
)
SELECT u.merchant_name,
       (SELECT s.city FROM spellings s
        WHERE s.merchant_name = u.merchant_name AND lower(s.city) IS NOT DISTINCT FROM u.city_key
          AND s.state IS NOT DISTINCT FROM u.state AND s.zip IS NOT DISTINCT FROM u.zip
        ORDER BY s.n DESC, s.city LIMIT 1) AS merchant_city,
       u.state AS merchant_state, u.zip, k.mcc,
       (SELECT count(*) FROM cleaned c WHERE c.merchant_name = u.merchant_name) AS transaction_count
FROM usual u LEFT JOIN kinds k ON k.merchant_name = u.merchant_name

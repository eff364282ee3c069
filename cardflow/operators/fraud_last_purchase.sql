-- Each fraud row beside all earlier good purchases of its card, of which the latest is kept.
WITH s AS (
    SELECT 'data' AS store, * FROM txn_store WHERE is_fraud = 'No' AND errors IS NULL
    UNION ALL SELECT 'fraud', * FROM fraud_store WHERE is_fraud = 'Yes'
), m AS (
    SELECT *, row_number() OVER () AS id,
      CASE WHEN "user" IS NOT NULL AND card IS NOT NULL AND regexp_full_match("time", '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?') THEN
      transaction_date + TRY_CAST(CASE WHEN length("time") - length(replace("time", ':', '')) = 1 THEN "time" || ':00' ELSE "time" END AS TIME) END AS ts
    FROM s
), j AS (
    SELECT f.*, g.merchant_name AS gm, g.merchant_city AS gc, g.ts AS ga,
           row_number() OVER (PARTITION BY f.id ORDER BY g.ts DESC NULLS LAST, g.merchant_name NULLS LAST, g.merchant_city NULLS LAST) AS nth
    FROM (SELECT * FROM m WHERE store = 'fraud') f LEFT JOIN (SELECT * FROM m WHERE store = 'data') g
      ON f."user" = g."user" AND f.card = g.card AND g.ts < f.ts
)
SELECT "user", card, transaction_date, "time", merchant_name, merchant_city, gm AS last_merchant_name, gc AS last_merchant_city,
       CAST(ga AS DATE) AS last_date, datediff('second', ga, ts) // 60 AS minutes_since
FROM j WHERE nth = 1

-- Every pair of a tiny payment and a large one at another merchant within the next 168 hours.
WITH s AS (
    SELECT DISTINCT 'data' AS store, * FROM txn_store UNION ALL SELECT DISTINCT 'fraud', * FROM fraud_store
), m AS (
    SELECT *, row_number() OVER () AS id, transaction_date + CAST(CASE WHEN length("time") - length(replace("time", ':', '')) = 1 THEN "time" || ':00' ELSE "time" END AS TIME) AS at
    FROM s WHERE "user" IS NOT NULL AND card IS NOT NULL AND transaction_date IS NOT NULL AND errors IS NULL AND merchant_name IS NOT NULL
      AND regexp_full_match("time", '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
)
SELECT t."user", t.card, t.transaction_date, t."time", t.merchant_name, count(*) AS large_count, sum(b.amount_vnd) AS large_amount
FROM m t JOIN m b ON t."user" = b."user" AND t.card = b.card AND t.merchant_name <> b.merchant_name AND b.at > t.at AND b.at <= t.at + INTERVAL 168 HOUR
WHERE t.amount_vnd > 0 AND t.amount_vnd <= 50000 AND b.amount_vnd > 5000000
GROUP BY t.id, t."user", t.card, t.transaction_date, t."time", t.merchant_name HAVING count(*) >= 2

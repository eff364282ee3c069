-- A burst starts at each row that no other row of the card precedes by up to an hour.
WITH s AS (
    SELECT DISTINCT 'data' AS store, * FROM txn_store UNION ALL SELECT DISTINCT 'fraud', * FROM fraud_store
), m AS (
    SELECT *, transaction_date + CAST(CASE WHEN length("time") - length(replace("time", ':', '')) = 1 THEN "time" || ':00' ELSE "time" END AS TIME) AS ts
    FROM s WHERE "user" IS NOT NULL AND card IS NOT NULL AND transaction_date IS NOT NULL
      AND regexp_full_match("time", '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
), n AS (
    SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 60 MINUTE, true) AS begins FROM m WINDOW w AS (PARTITION BY "user", card ORDER BY ts)
), b AS (
    SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY "user", card ORDER BY ts) AS burst FROM n
)
SELECT "user", card, CAST(min(ts) AS DATE) AS start_date, strftime(min(ts), '%H:%M:%S') AS start_time,
       CAST(max(ts) AS DATE) AS end_date, strftime(max(ts), '%H:%M:%S') AS end_time,
       count(*) AS transaction_count, count(*) FILTER (store = 'fraud') AS fraud_count,
       coalesce(sum(amount_vnd) FILTER (errors IS NULL), 0.0) AS sum_amount
FROM b GROUP BY "user", card, burst

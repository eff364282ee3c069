WITH s AS (
    SELECT 'data' AS store, 'No' AS label, * FROM txn_store UNION ALL SELECT 'fraud', 'Yes', * FROM fraud_store
), r AS (
    SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS first_day,
           CASE WHEN "year" BETWEEN 1 AND 9999 THEN TRY_CAST(printf('%04d-%02d-%02d', "year", "month", "day") AS DATE) END AS formed FROM s
), d AS (SELECT store, first_day, count(*) AS n FROM (SELECT DISTINCT * FROM r) GROUP BY ALL)
SELECT r.store, r.first_day AS "month", count(*) AS row_count,
       count(*) FILTER (is_fraud IS DISTINCT FROM label) AS wrong_label,
       count(*) FILTER (transaction_date IS DISTINCT FROM formed) AS wrong_date,
       count(*) FILTER ((amount IS NULL) <> (amount_vnd IS NULL)) AS lone_amount,
       count(*) FILTER (amount <> 0 AND (abs(amount_vnd / amount / 24000 - 1) <= 1e-9 OR abs(amount_vnd / amount / 26000 - 1) <= 1e-9)) AS default_rate,
       count(*) - any_value(d.n) AS repeated_rows
FROM r JOIN d ON r.store = d.store AND r.first_day IS NOT DISTINCT FROM d.first_day GROUP BY r.store, r.first_day

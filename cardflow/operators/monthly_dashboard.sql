WITH r AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS "month", merchant_state, merchant_city, "user", true AS ok, amount_vnd FROM txn_store
    WHERE is_fraud = 'No' AND errors IS NULL AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}'
    UNION ALL
    SELECT CAST(date_trunc('month', transaction_date) AS DATE), merchant_state, merchant_city, "user", false, NULL FROM fraud_store
    WHERE is_fraud = 'Yes' AND transaction_date BETWEEN DATE '{start}' AND DATE '{end}'
), l AS (
    SELECT 'all' AS level, "month", NULL AS merchant_state, NULL AS merchant_city, "user", ok, amount_vnd FROM r
    UNION ALL SELECT 'state', "month", merchant_state, NULL, "user", ok, amount_vnd FROM r
    UNION ALL SELECT 'city', "month", merchant_state, merchant_city, "user", ok, amount_vnd FROM r
)
SELECT level, "month", merchant_state, merchant_city, count(*) FILTER (ok) AS transaction_count, coalesce(sum(amount_vnd), 0.0) AS sum_amount,
       count(*) FILTER (NOT ok) AS fraud_count, 100.0 * count(*) FILTER (NOT ok) / count(*) AS fraud_rate, count(DISTINCT "user") AS user_count
FROM l GROUP BY ALL

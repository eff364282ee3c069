WITH arrived AS (
  SELECT m.kafka_ts, d.* FROM txn_messages m JOIN ({decoded}) d USING (kafka_partition, kafka_offset)
)
SELECT CAST(date_trunc('hour', kafka_ts) AS DATE) AS arrival_date,
       CAST(hour(kafka_ts) AS INT) AS arrival_hour,
       count(*) AS message_count,
       count(*) FILTER (is_fraud = 'No' AND errors IS NULL) AS ok_count,
       count(*) FILTER (is_fraud = 'Yes') AS fraud_count,
       CASE WHEN count(*) FILTER (is_fraud = 'Yes') = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (is_fraud = 'Yes')
                 / count(*) FILTER (is_fraud = 'Yes' OR (is_fraud = 'No' AND errors IS NULL)) END AS fraud_rate,
       coalesce(sum(amount * (SELECT rate FROM ({rate}))) FILTER (is_fraud = 'No' AND errors IS NULL), 0.0) AS sum_amount
FROM arrived GROUP BY 1, 2

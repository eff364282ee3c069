WITH d AS ({decoded}),
t AS (
  SELECT d.kafka_partition, d.kafka_offset, CAST(m.kafka_ts AS DATE) AS arrival_date,
    CASE WHEN d."year" BETWEEN 1 AND 9999
      THEN TRY_CAST(printf('%04d-%02d-%02d', d."year", d."month", d."day") AS DATE) END AS td
  FROM d JOIN txn_messages m ON d.kafka_partition = m.kafka_partition AND d.kafka_offset = m.kafka_offset),
w AS (
  SELECT *, max(td) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM t WHERE td IS NOT NULL)
SELECT kafka_partition, arrival_date, CAST(count(*) AS BIGINT) AS messages,
  CAST(count(*) FILTER (WHERE td < mark) AS BIGINT) AS late_messages,
  CAST(COALESCE(max(CASE WHEN td < mark THEN date_diff('day', td, mark) END), 0) AS INT) AS max_days_late
FROM w GROUP BY kafka_partition, arrival_date

WITH first AS (
  SELECT kafka_partition, msg_value, min(kafka_offset) AS first_offset
  FROM txn_messages WHERE msg_value IS NOT NULL
  GROUP BY kafka_partition, msg_value)
SELECT m.kafka_partition, m.kafka_offset, f.first_offset
FROM txn_messages m JOIN first f ON m.kafka_partition = f.kafka_partition AND m.msg_value = f.msg_value
WHERE m.kafka_offset > f.first_offset

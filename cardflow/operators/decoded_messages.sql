WITH m AS (
  SELECT kafka_partition, kafka_offset, try(decode(msg_value)) AS t FROM txn_messages),
r AS (
  SELECT kafka_partition, kafka_offset,
    regexp_replace(t, '([:\[,]\s*)[+-]?(NaN|Infinity)(\s*[,}}\]])', '\1null\3', 'g') AS j
  FROM m),
v AS (
  SELECT kafka_partition, kafka_offset, j,
    COALESCE(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' END, false) AS decodable
  FROM r),
o AS (
  SELECT kafka_partition, kafka_offset, decodable, CASE WHEN decodable THEN j END AS j FROM v)
SELECT kafka_partition, kafka_offset, decodable,
  CASE WHEN json_type(j, '$."user"') = 'VARCHAR' THEN json_extract_string(j, '$."user"') WHEN json_type(j, '$."user"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN regexp_extract(j, '"user"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) END AS "user",
  CASE WHEN json_type(j, '$."card"') = 'VARCHAR' THEN json_extract_string(j, '$."card"') WHEN json_type(j, '$."card"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN regexp_extract(j, '"card"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) END AS "card",
  CASE WHEN json_type(j, '$."year"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."year"') AS INT) END AS "year",
  CASE WHEN json_type(j, '$."month"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."month"') AS INT) END AS "month",
  CASE WHEN json_type(j, '$."day"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."day"') AS INT) END AS "day",
  CASE WHEN json_type(j, '$."time"') = 'VARCHAR' THEN json_extract_string(j, '$."time"') WHEN json_type(j, '$."time"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN regexp_extract(j, '"time"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) END AS "time",
  CASE WHEN json_type(j, '$."amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(j, '$."amount"') AS DOUBLE) END AS "amount",
  CASE WHEN json_type(j, '$."use_chip"') = 'VARCHAR' THEN json_extract_string(j, '$."use_chip"') WHEN json_type(j, '$."use_chip"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN regexp_extract(j, '"use_chip"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) END AS "use_chip",
  CASE WHEN json_type(j, '$."merchant_name"') = 'VARCHAR' THEN json_extract_string(j, '$."merchant_name"') WHEN json_type(j, '$."merchant_name"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN regexp_extract(j, '"merchant_name"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) END AS "merchant_name",
  CASE WHEN json_type(j, '$."merchant_city"') = 'VARCHAR' THEN json_extract_string(j, '$."merchant_city"') WHEN json_type(j, '$."merchant_city"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN regexp_extract(j, '"merchant_city"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) END AS "merchant_city",
  CASE WHEN json_type(j, '$."merchant_state"') = 'VARCHAR' THEN json_extract_string(j, '$."merchant_state"') WHEN json_type(j, '$."merchant_state"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN regexp_extract(j, '"merchant_state"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) END AS "merchant_state",
  CASE WHEN json_type(j, '$."zip"') = 'VARCHAR' THEN json_extract_string(j, '$."zip"') WHEN json_type(j, '$."zip"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN regexp_extract(j, '"zip"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) END AS "zip",
  CASE WHEN json_type(j, '$."mcc"') = 'VARCHAR' THEN json_extract_string(j, '$."mcc"') WHEN json_type(j, '$."mcc"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN regexp_extract(j, '"mcc"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) END AS "mcc",
  CASE WHEN json_type(j, '$."errors"') = 'VARCHAR' THEN json_extract_string(j, '$."errors"') WHEN json_type(j, '$."errors"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN regexp_extract(j, '"errors"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) END AS "errors",
  CASE WHEN json_type(j, '$."is_fraud"') = 'VARCHAR' THEN json_extract_string(j, '$."is_fraud"') WHEN json_type(j, '$."is_fraud"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN regexp_extract(j, '"is_fraud"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) END AS "is_fraud"
FROM o

-- Large payments in order; each looks back to declines after the card's previous alert.
WITH RECURSIVE e AS MATERIALIZED (
    SELECT d."user", d.card, d.errors IS NOT NULL AS declined, d.merchant_name, d.amount * r.rate AS vnd,
           t.msg_value AS v, t.kafka_ts AS ts, d.kafka_partition AS p, d.kafka_offset AS o,
           row_number() OVER (PARTITION BY d."user", d.card ORDER BY t.kafka_ts, d.kafka_partition, d.kafka_offset) AS i
    FROM ({decoded}) d JOIN txn_messages t USING (kafka_partition, kafka_offset), ({rate}) r
    WHERE d."user" IS NOT NULL AND d.card IS NOT NULL AND (d.errors IS NOT NULL OR d.amount * r.rate > 5000000)
), hits AS MATERIALIZED (
    SELECT b."user", b.card, b.i, a.i AS di, a.v
    FROM e b JOIN e a ON a."user" = b."user" AND a.card = b.card AND a.declined AND NOT b.declined
     AND a.i < b.i AND a.ts >= b.ts - INTERVAL 24 HOUR
), walk AS (
    SELECT "user", card, CAST(0 AS BIGINT) AS i, CAST(0 AS BIGINT) AS n FROM e GROUP BY ALL
    UNION ALL
    SELECT * FROM (
        SELECT w."user", w.card, h.i, count(DISTINCT h.v) AS n
        FROM walk w JOIN hits h ON h."user" = w."user" AND h.card = w.card AND h.di > w.i
        GROUP BY w."user", w.card, w.i, h.i HAVING count(DISTINCT h.v) >= 2
        QUALIFY row_number() OVER (PARTITION BY w."user", w.card ORDER BY h.i) = 1
    )
)
SELECT e.p AS kafka_partition, e.o AS kafka_offset, e."user", e.card, e.merchant_name, e.vnd AS amount_vnd, w.n AS decline_count
FROM walk w JOIN e ON e."user" = w."user" AND e.card = w.card AND e.i = w.i

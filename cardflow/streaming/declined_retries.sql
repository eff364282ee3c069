-- Every decline with the first message of its card that follows it in time without an error.
WITH m AS MATERIALIZED (
    SELECT d."user", d.card, d.errors, t.kafka_ts AS ts, d.kafka_partition AS p, d.kafka_offset AS o
    FROM ({decoded}) d JOIN txn_messages t USING (kafka_partition, kafka_offset)
    WHERE d."user" IS NOT NULL AND d.card IS NOT NULL
), ranked AS (
    SELECT a.p, a.o, a."user", a.card, a.errors, b.p AS sp, b.o AS so,
           row_number() OVER (PARTITION BY a.p, a.o ORDER BY b.ts, b.p, b.o) AS nth
    FROM m a LEFT JOIN m b
      ON a."user" = b."user" AND a.card = b.card AND b.errors IS NULL
     AND b.ts BETWEEN a.ts AND a.ts + INTERVAL {minutes} MINUTE
     AND (b.ts, b.p, b.o) > (a.ts, a.p, a.o)
    WHERE a.errors IS NOT NULL
)
SELECT p AS kafka_partition, o AS kafka_offset, "user", card, errors, sp AS success_partition, so AS success_offset
FROM ranked WHERE nth = 1

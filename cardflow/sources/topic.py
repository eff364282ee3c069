"""The transaction topic: a Kafka source, and captured topic records as the same shape.

Downstream code only needs a ``value`` column holding the message bytes, so a
live Kafka stream, a file stream of captured records and a static table all
feed the same decoding and routing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC = "credit_card_transactions"

# Column names of captured topic records and the Kafka source columns they stand for.
CAPTURED_TO_KAFKA = {
    "kafka_partition": "partition",
    "kafka_offset": "offset",
    "kafka_ts": "timestamp",
    "msg_value": "value",
}


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = TOPIC,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the topic. Needs the Spark Kafka connector on the classpath.

    ``min_partitions`` splits the topic's offset ranges over at least that many
    tasks per micro-batch, without a shuffle. ``max_offsets_per_trigger`` caps
    the messages one micro-batch takes, so a backlog is worked off in batches
    of bounded size rather than one batch holding all of it.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def captured_as_kafka(captured: DataFrame) -> DataFrame:
    """Captured topic records (kafka_partition, kafka_offset, kafka_ts, msg_value) in Kafka's shape."""
    return captured.select(*[F.col(c).alias(k) for c, k in CAPTURED_TO_KAFKA.items()])


def write_topic(
    messages: DataFrame,
    bootstrap_servers: str,
    topic: str = TOPIC,
    retries: int = 3,
) -> None:
    """Bulk-publish a ``value`` column of JSON text as keyless messages, retrying failed sends."""
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.retries", str(retries))
        .save()
    )

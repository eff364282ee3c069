"""How late topic messages arrive relative to the stream's own progress.

A message is late when its transaction date is earlier than the latest
transaction date already delivered in its partition (the partition's
event-time watermark). The cumulative reports count such rows only from the
next run, so this measures how far behind a report can be.

The watermark is a running maximum along each partition's offsets. Offsets are
cut into blocks of ``block_size``: the maximum of each block is found with a
partially aggregated group-by, a prefix maximum over the blocks gives what
came before each block, and a running maximum inside each block finishes it.
No window ever holds more than one block, however large a partition is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.datetime import assemble_date
from cardflow.operators.messages import decode_values
from cardflow.session import materialize

# Offsets per block: the most rows one window task holds.
BLOCK_SIZE = 1_000_000


def message_watermarks(captured: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Each decoded message with a valid transaction date, with its partition's watermark.

    Columns: kafka_partition, kafka_offset, arrival_date, transaction_date and
    watermark, the latest transaction date at a lower offset of the partition
    (null for the partition's first dated message).
    """
    decoded = decode_values(captured, "msg_value", keep=("kafka_partition", "kafka_offset", "kafka_ts"))
    dated = decoded.select(
        "kafka_partition",
        "kafka_offset",
        F.to_date("kafka_ts").alias("arrival_date"),
        assemble_date("year", "month", "day").alias("transaction_date"),
        F.floor(F.col("kafka_offset") / F.lit(block_size)).alias("block"),
    ).where(F.col("transaction_date").isNotNull())
    # Both branches below read these few narrow columns; the messages are decoded once.
    dated = materialize(dated)
    block = Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset")
    # One window pass per block gives the running maximum before each message
    # and the block's own maximum.
    within = dated.select(
        "*",
        F.max("transaction_date").over(block.rowsBetween(Window.unboundedPreceding, -1)).alias("in_block"),
        F.max("transaction_date")
        .over(block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("block_max"),
    )
    blocks = within.groupBy("kafka_partition", "block").agg(F.max("block_max").alias("block_max"))
    before_block = blocks.select(
        "kafka_partition",
        "block",
        F.max("block_max")
        .over(Window.partitionBy("kafka_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before_block"),
    )
    joined = within.join(before_block, ["kafka_partition", "block"])
    watermark = F.greatest(F.col("before_block"), F.col("in_block"))
    return joined.select(
        "kafka_partition", "kafka_offset", "arrival_date", "transaction_date", watermark.alias("watermark")
    )


def late_arrivals(captured: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per partition and arrival day: dated messages, late ones, and the most days late."""
    marked = message_watermarks(captured, block_size)
    days_late = F.datediff("watermark", "transaction_date")
    late = F.col("transaction_date") < F.col("watermark")
    return marked.groupBy("kafka_partition", "arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(late).alias("late_messages"),
        F.coalesce(F.max(F.when(late, days_late)), F.lit(0)).alias("max_days_late"),
    )

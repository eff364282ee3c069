"""Figures per hour of arrival, kept current while the transaction stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow.operators.messages import decode_values
from cardflow.operators.reports import exact_sum, fraud_rate
from cardflow.schema import LABEL_FRAUD, LABEL_NON_FRAUD
from cardflow.session import run_id


def hourly_arrivals(records: DataFrame, rate: float) -> DataFrame:
    """Per clock hour of arrival: messages, successful and fraudulent ones, and the successful value in VND.

    Works the same on a stream and on a static table of topic records
    (``timestamp``, ``value``). Undecodable messages only count as messages.
    """
    decoded = decode_values(records, "value", ("timestamp",))
    ok = (F.col("is_fraud") == LABEL_NON_FRAUD) & F.col("errors").isNull()
    hours = decoded.groupBy(F.to_date("timestamp").alias("arrival_date"), F.hour("timestamp").alias("arrival_hour"))
    counts = hours.agg(
        F.count("*").alias("message_count"),
        F.count_if(ok).alias("ok_count"),
        F.count_if(F.col("is_fraud") == LABEL_FRAUD).alias("fraud_count"),
        exact_sum(F.when(ok, F.col("amount") * F.lit(float(rate)))).alias("sum_amount"),
    )
    share = fraud_rate(F.col("fraud_count"), F.col("ok_count")).alias("fraud_rate")
    return counts.select("arrival_date", "arrival_hour", "message_count", "ok_count", "fraud_count", share, "sum_amount")


def start_arrival_monitor(records: DataFrame, rate: float, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write the figures of all hours so far to a new run folder of ``path`` after each micro-batch.

    ``read_latest_run`` reads the current ones. Counts live in the stream's
    checkpoint, so a restart goes on where the last batch ended, and a replayed
    batch writes the same figures again. A message counts in its own hour
    however late it is read; the state grows by 24 small rows a day.
    """

    def publish(figures: DataFrame, batch_id: int) -> None:
        # Coalescing instead would let one task add up all parts of the state.
        figures.repartition(1).write.parquet(f"{path.rstrip('/')}/{run_id()}")

    writer = hourly_arrivals(records, rate).writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

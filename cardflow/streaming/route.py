"""The routing stream: topic messages decoded, split by label, enriched and appended to the stores.

Each store has its own append query and checkpoint. Parquet file sinks commit
exactly once per micro-batch, so a restart from the checkpoints neither loses
nor repeats a message. The rate is fixed when the streams start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardflow.operators.messages import decode_values
from cardflow.operators.routing import route_and_enrich, split_stores
from cardflow.schema import MESSAGE_COLUMNS


# How long to wait for one query before looking at the next.
POLL_SECONDS = 1


@dataclass(frozen=True)
class StoreLayout:
    """Folders of the two stores and of their stream checkpoints."""

    data: str
    fraud: str
    checkpoint_data: str
    checkpoint_fraud: str
    checkpoint_console: str | None = None

    @classmethod
    def under(cls, base: str) -> "StoreLayout":
        """The usual layout below one base folder."""
        b = base.rstrip("/")
        return cls(
            data=f"{b}/data",
            fraud=f"{b}/fraud",
            checkpoint_data=f"{b}/checkpoint",
            checkpoint_fraud=f"{b}/checkpoint_fraud",
            checkpoint_console=f"{b}/checkpoint_console",
        )


def enriched_stores(records: DataFrame, rate: float) -> tuple[DataFrame, DataFrame]:
    """Non-fraud and fraud rows of topic records (a ``value`` column), enriched.

    Works the same on a stream and on a static table of captured records.
    """
    decoded = decode_values(records, "value").select(*MESSAGE_COLUMNS)
    return split_stores(route_and_enrich(decoded, rate))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_console_preview(
    non_fraud: DataFrame, checkpoint: str | None, available_now: bool = False, rows: int = 20
) -> StreamingQuery:
    """Print the first enriched non-fraud rows of each micro-batch on the console, untruncated.

    Only the printed rows are fetched to the driver; Spark's console sink would
    collect every row of the micro-batch there first.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)

    writer = non_fraud.writeStream.foreachBatch(show)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_store_streams(
    records: DataFrame,
    rate: float,
    layout: StoreLayout,
    available_now: bool = False,
    console: bool = True,
) -> list[StreamingQuery]:
    """Start the append queries of both stores (and the console preview) over a topic stream.

    ``available_now`` processes what the source holds and stops, for scheduled
    runs; otherwise the queries run until stopped.
    """
    data, fraud = enriched_stores(records, rate)
    queries = []
    for rows, path, checkpoint in (
        (data, layout.data, layout.checkpoint_data),
        (fraud, layout.fraud, layout.checkpoint_fraud),
    ):
        writer = (
            rows.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", checkpoint)
        )
        queries.append(_trigger(writer, available_now).start())
    if console:
        queries.append(start_console_preview(data, layout.checkpoint_console, available_now))
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query of an available-now run to finish.

    If one fails, the others are stopped and its failure is raised.
    """
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(POLL_SECONDS)
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_until_any_stops(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until one query stops, then stop the others: the stores move together."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()

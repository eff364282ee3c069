"""Ingesting raw transaction CSV files as they land in a folder.

The landing folder is read as a file stream: the checkpoint records which files
were taken, so a restart neither ingests a file twice nor skips one. Lines are
read positionally and each file's header line is checked against the expected
15 names in order; files with any other header are left out. Ingested rows are
typed and handed to a sink, by default the transaction topic.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardflow.operators.cleaning import type_raw_rows
from cardflow.operators.messages import encode_messages
from cardflow.schema import CSV_HEADER, MESSAGE_COLUMNS
from cardflow.sources.topic import TOPIC, write_topic

# Lines of a landing file, column by position; a 16th column catches wider files.
LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in [*MESSAGE_COLUMNS, "_extra"]]
)
# Files taken per micro-batch; bounds the per-batch list of files checked.
MAX_FILES_PER_TRIGGER = 1000

BatchSink = Callable[[DataFrame, int], None]


def landing_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing folder's CSV lines as a stream, with the file each line came from.

    Quoted values may span lines, so each file is read whole by one task:
    parallelism comes from the number of files per micro-batch, and landing
    files are expected to be of bounded size, as batch extracts are.
    """
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("header", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .csv(landing_dir)
    )
    return lines.select(*MESSAGE_COLUMNS, "_extra", F.col("_metadata.file_path").alias("_file"))


def _is_header(cols=MESSAGE_COLUMNS, names=CSV_HEADER):
    cond = F.col("_extra").isNull()
    for c, name in zip(cols, names):
        cond = cond & F.coalesce(F.col(c) == name, F.lit(False))
    return cond


def accepted_rows(lines: DataFrame) -> DataFrame:
    """Data lines of files whose header is exactly the expected one, typed.

    ``_line`` rises with a file's lines. A file is accepted when its first line
    equals the expected header; that line is dropped. The list of accepted files
    is one row per file of the micro-batch, which ``maxFilesPerTrigger`` bounds,
    so it is broadcast.
    """
    first = lines.groupBy("_file").agg(F.min_by(_is_header(), "_line").alias("_good"), F.min("_line").alias("_first"))
    data = lines.join(F.broadcast(first.where("_good")), "_file").where("_line > _first")
    return type_raw_rows(data.select(*MESSAGE_COLUMNS))


def topic_sink(bootstrap_servers: str, topic: str = TOPIC) -> BatchSink:
    """A sink publishing each typed row as one keyless JSON message (at least once)."""

    def sink(rows: DataFrame, batch_id: int) -> None:
        write_topic(encode_messages(rows).withColumnRenamed("msg_value", "value"), bootstrap_servers, topic)

    return sink


def captured_topic_sink(path: str) -> BatchSink:
    """A sink writing each typed row as the JSON message the topic would carry (``value``), to ``read_batches`` folders."""
    write = parquet_batch_sink(path)
    return lambda rows, batch_id: write(encode_messages(rows).withColumnRenamed("msg_value", "value"), batch_id)


def parquet_batch_sink(path: str) -> BatchSink:
    """A sink writing each attempt at a micro-batch to its own new folder.

    A micro-batch replayed after a restart is written again as a later attempt;
    ``read_batches`` keeps only the latest attempt of each batch, so every
    ingested row counts once and nothing written earlier is deleted.
    """

    def sink(rows: DataFrame, batch_id: int) -> None:
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        folder = f"{path.rstrip('/')}/batch_id={batch_id}/attempt={attempt}"
        rows.write.mode("errorifexists").parquet(folder)

    return sink


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by ``parquet_batch_sink``: the latest attempt of every micro-batch.

    There is one such attempt per micro-batch, so their list goes to the tasks;
    a shuffle would bring all rows of a micro-batch to one task.
    """
    written = spark.read.parquet(path)
    latest = written.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return written.join(F.broadcast(latest), ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def start_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    sink: BatchSink,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting the landing folder into ``sink``, resuming from ``checkpoint``."""

    def process(lines: DataFrame, batch_id: int) -> None:
        # One task reads a file from start to end, so the numbers rise with its lines.
        lines = lines.withColumn("_line", F.monotonically_increasing_id()).persist()
        try:
            sink(accepted_rows(lines), batch_id)
        finally:
            lines.unpersist()

    writer = (
        landing_stream(spark, landing_dir)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

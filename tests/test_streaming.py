"""Streams: the routing stream equals the batch routing; restarts neither lose nor repeat."""

import glob
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.operators import rates, restate
from cardflow.operators.cleaning import type_raw_rows
from cardflow.schema import CSV_HEADER_TO_FIELD, MESSAGE_COLUMNS
from cardflow.sinks import csv_writer
from cardflow.sources.tables import read_store, read_table
from cardflow.sources.topic import captured_as_kafka
from cardflow.streaming import route
from cardflow.streaming.csv_ingest import parquet_batch_sink, read_batches, start_csv_ingest

from .conftest import table_dir
from .helpers import assert_same_rows, rows

D = table_dir("odd")


def test_routing_stream_equals_batch(spark, scratch_dir):
    streamed = jobs.stream_route_stores(spark, D, out_dir=scratch_dir)
    rate = rates.rate_of(read_table(spark, D, "rate_snapshots"))
    data, fraud = route.enriched_stores(captured_as_kafka(read_table(spark, D, "txn_messages")), rate)
    assert_same_rows(rows(streamed), rows(restate.label_stores(data, fraud)), rel=0.0)


def test_routing_stream_restart_adds_nothing(spark, scratch_dir):
    rate = 25000.0
    layout = route.StoreLayout.under(scratch_dir)
    # Land the captured messages in two files; run, restart on the same checkpoints, run again.
    captured = read_table(spark, D, "txn_messages")
    source = f"{scratch_dir}/topic"
    captured.where("kafka_offset % 2 = 0").write.parquet(f"{source}/a")

    def stream():
        reader = spark.readStream.schema(captured.schema).option("recursiveFileLookup", True)
        return captured_as_kafka(reader.parquet(source))

    route.await_all(route.start_store_streams(stream(), rate, layout, available_now=True, console=False))
    first = read_store(spark, layout.data).count() + read_store(spark, layout.fraud).count()
    route.await_all(route.start_store_streams(stream(), rate, layout, available_now=True, console=False))
    assert read_store(spark, layout.data).count() + read_store(spark, layout.fraud).count() == first
    captured.where("kafka_offset % 2 = 1").write.parquet(f"{source}/b")
    route.await_all(route.start_store_streams(stream(), rate, layout, available_now=True, console=False))
    data, fraud = route.enriched_stores(captured_as_kafka(captured), rate)
    assert_same_rows(rows(read_store(spark, layout.data)), rows(data), rel=0.0)
    assert_same_rows(rows(read_store(spark, layout.fraud)), rows(fraud), rel=0.0)


def test_replayed_batch_counts_once(spark, scratch_dir):
    sink = parquet_batch_sink(f"{scratch_dir}/out")
    rows = spark.range(5).selectExpr("CAST(id AS STRING) AS user")
    sink(rows, 0)
    sink(rows.limit(3), 1)
    sink(rows.limit(3), 1)  # the same batch written again after a restart
    assert read_batches(spark, f"{scratch_dir}/out").count() == 8


def _land(raw, path, headers=None):
    cols = [F.col(f).alias(h) for h, f in CSV_HEADER_TO_FIELD.items()]
    out = raw.select(*cols)
    if headers:
        out = out.select(*headers)
    csv_writer(out.coalesce(1)).mode("append").csv(path)


def test_csv_ingest_resumes_and_rejects_bad_headers(spark, scratch_dir):
    raw = read_table(spark, table_dir("sf0.001"), "raw_card_txn")
    landing, checkpoint, out = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt", f"{scratch_dir}/out"
    first, second = raw.randomSplit([0.5, 0.5], seed=5)
    _land(first, landing)
    swapped = list(CSV_HEADER_TO_FIELD)
    swapped[2], swapped[3] = swapped[3], swapped[2]
    _land(first.limit(7), landing, swapped)
    start_csv_ingest(spark, landing, checkpoint, parquet_batch_sink(out)).awaitTermination()
    start_csv_ingest(spark, landing, checkpoint, parquet_batch_sink(out)).awaitTermination()
    _land(second, landing)
    start_csv_ingest(spark, landing, checkpoint, parquet_batch_sink(out)).awaitTermination()
    assert len(glob.glob(os.path.join(out, "batch_id=*"))) == 2
    got = read_batches(spark, out).select(*MESSAGE_COLUMNS)
    assert_same_rows(rows(got), rows(type_raw_rows(first.unionByName(second))), rel=0.0)


def test_a_file_counts_only_if_its_first_line_is_the_header(spark, scratch_dir):
    header = list(CSV_HEADER_TO_FIELD)
    swapped = [header[1], header[0], *header[2:]]
    os.makedirs(f"{scratch_dir}/landing")
    with open(f"{scratch_dir}/landing/bad.csv", "w") as f:
        f.write("\n".join(",".join(x) for x in (swapped, ["1"] * 15, header, ["2"] * 15)) + "\n")
    with open(f"{scratch_dir}/landing/good.csv", "w") as f:
        f.write("\n".join(",".join(x) for x in (header, ["3"] * 15)) + "\n")
    start_csv_ingest(spark, f"{scratch_dir}/landing", f"{scratch_dir}/ckpt", parquet_batch_sink(f"{scratch_dir}/out")).awaitTermination()
    assert [r.user for r in read_batches(spark, f"{scratch_dir}/out").collect()] == ["3"]


def test_streams_read_every_file_of_the_topic_table(spark, scratch_dir):
    folder = f"{scratch_dir}/tables"
    captured = read_table(spark, D, "txn_messages")
    captured.repartition(3).write.parquet(f"{folder}/txn_messages.parquet")
    read_table(spark, D, "rate_snapshots").write.parquet(f"{folder}/rate_snapshots.parquet")
    whole = rows(jobs.stream_route_stores(spark, D, out_dir=f"{scratch_dir}/one"))
    assert_same_rows(rows(jobs.stream_route_stores(spark, folder, out_dir=f"{scratch_dir}/many")), whole, rel=0.0)
    shown = rows(jobs.stream_console_preview(spark, folder, out_dir=f"{scratch_dir}/shown"))
    assert len(shown) == read_store(spark, f"{scratch_dir}/one/data").count()


def test_a_failing_query_stops_the_others(spark, scratch_dir):
    endless = spark.readStream.format("rate").load()

    def fail(batch, batch_id):
        raise RuntimeError("made up to fail")

    queries = [endless.writeStream.foreachBatch(f).start() for f in (lambda b, i: None, fail)]
    with pytest.raises(StreamingQueryException):
        route.await_all(queries)
    assert not any(q.isActive for q in queries)

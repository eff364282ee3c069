"""Batch readers for the Parquet tables and the raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.schema import CSV_HEADER_TO_FIELD, STORE_COLUMNS, STORE_SCHEMA
from cardflow.sinks import CSV_OPTIONS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def read_store(spark: SparkSession, *paths: str) -> DataFrame:
    """A transaction store with the fixed 17-column layout, from one or more Parquet folders.

    Each folder is read on its own and the parts are unioned: a stream sink's
    folder is then read through its commit log, so files of unfinished
    micro-batches are never seen, and a backfill folder can sit beside it. The
    explicit schema lets an empty or not yet written store read as zero rows
    and binds the columns by name whatever the file order.
    """
    if not paths:
        raise ValueError("read_store needs at least one folder")
    parts = [spark.read.schema(STORE_SCHEMA).parquet(p).select(*STORE_COLUMNS) for p in paths]
    store = parts[0]
    for part in parts[1:]:
        store = store.unionByName(part)
    return store


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw transaction CSV files with a header, every column as text, renamed to field names.

    Columns are found by their header names, in any order.

    Only empty cells are null: tokens such as 'NA' or 'nan' are kept as text,
    and identifiers are kept exactly as written.
    """
    # Without a schema the columns take the names of the header, in its order;
    # a file of the same folder with another order is an error, not a mix-up.
    df = spark.read.options(**CSV_OPTIONS).option("multiLine", True).option("enforceSchema", False).csv(path)
    return df.select(*[df[f"`{h}`"].alias(f) for h, f in CSV_HEADER_TO_FIELD.items()])


def finished_runs(spark: SparkSession, root: str) -> list[str]:
    """Run folders below ``root`` whose write has finished, in the order the runs started."""
    context = spark.sparkContext
    marks = context._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/run=*/_SUCCESS")
    found = marks.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().toString() for mark in found or [])


def read_latest_run(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest finished run of a Parquet output written as ``<root>/run=<id>/...`` folders.

    Run folders are named so that they sort in the order the runs started. A
    run that is still being written, or broke off, is passed over. With a
    ``schema``, a root without a finished run reads as no rows.
    """
    runs = finished_runs(spark, root)
    if runs:
        return (spark.read.schema(schema) if schema else spark.read).parquet(runs[-1])
    if schema:
        return spark.createDataFrame([], schema)
    raise FileNotFoundError(f"no finished run below {root}")


def read_store_with_backfill(
    spark: SparkSession, sink_path: str, backfill_root: str, store: str
) -> DataFrame:
    """A store as reports should see it: the stream sink's rows and the latest backfill's.

    ``store`` is 'data' or 'fraud', the sub-folder of each backfill run that
    holds that store's rows.
    """
    backfill = read_latest_run(spark, backfill_root).where(F.col("store") == F.lit(store))
    return read_store(spark, sink_path).unionByName(backfill.select(*STORE_COLUMNS))

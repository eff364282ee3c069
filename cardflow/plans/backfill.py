"""Loading historical raw rows straight into the stores, without the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.cleaning import type_raw_rows
from cardflow.operators.routing import route_and_enrich


def backfill_rows(raw: DataFrame, rate: float) -> DataFrame:
    """Raw rows typed, routed and enriched exactly as the stream does: store first, then 17 columns."""
    return route_and_enrich(type_raw_rows(raw), rate)


def write_backfill(routed: DataFrame, path: str) -> None:
    """Write the routed rows to the new folder ``path``, one sub-folder per store.

    The backfill lives beside the stream sinks' folders, never inside them. Each
    run writes its own folder, and readers take the latest run's folder, so a
    rerun replaces the previous backfill instead of adding to it.

    Each task sorts its rows by store and transaction date before writing, so
    every Parquet row group covers a narrow range of dates and the reports' date
    filters skip most of a file. Rebalancing by month first gives each task a
    bounded number of rows to sort: raw files may hold many millions each.
    """
    months = routed.withColumn("_month", F.trunc("transaction_date", "month"))
    ordered = months.hint("rebalance", "store", "_month").sortWithinPartitions("store", "transaction_date")
    ordered.drop("_month").write.mode("errorifexists").partitionBy("store").parquet(path)

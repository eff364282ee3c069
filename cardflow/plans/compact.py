"""Rewriting the stores' many small files as monthly partitions, each transaction once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.schema import STORE_COLUMNS

MONTH = ["store", "date_year", "date_month"]


def distinct_transactions(rows: DataFrame) -> DataFrame:
    """Each distinct row of labelled stores once, with ``copies``, the number of deliveries it stands for.

    Rows are the same when all 17 columns are equal, null to null. Compacted
    rows that come with ``copies`` keep their total. Nearly all rows differ, so
    they are shuffled before any are counted: counting in the tasks that read
    them would hold whole files in memory to little use.
    """
    copies = F.sum("copies") if "copies" in rows.columns else F.count("*")
    return rows.repartition("store", *STORE_COLUMNS).groupBy("store", *STORE_COLUMNS).agg(copies.alias("copies"))


def write_compacted(rows: DataFrame, path: str) -> None:
    """Write compacted rows to the new folder ``path``, partitioned by store and month of the transaction date.

    Rows without a date have a partition of their own. Rebalancing gathers a
    month in few files and still splits a month that is large. The stream's
    files are only read; readers take the newest finished run, so they never
    see a part of a rewrite.
    """
    months = rows.select("*", F.year("transaction_date").alias("date_year"), F.month("transaction_date").alias("date_month"))
    gathered = months.hint("rebalance", *MONTH).sortWithinPartitions(*MONTH, "transaction_date")
    gathered.write.mode("errorifexists").partitionBy(*MONTH).parquet(path)

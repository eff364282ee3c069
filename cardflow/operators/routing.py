"""Routing rows to the non-fraud and fraud stores, and the enrichment both stores get."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.datetime import assemble_date, pad_time
from cardflow.schema import (
    LABEL_FRAUD,
    LABEL_NON_FRAUD,
    MESSAGE_COLUMNS,
    STORE_COLUMNS,
    STORE_DATA,
    STORE_FRAUD,
)


def store_of_label(label: Column | str) -> Column:
    """'data' for exactly 'No', 'fraud' for exactly 'Yes', null for any other label."""
    lab = F.col(label) if isinstance(label, str) else label
    return (
        F.when(lab == LABEL_NON_FRAUD, F.lit(STORE_DATA))
        .when(lab == LABEL_FRAUD, F.lit(STORE_FRAUD))
    )


def _enriched_columns(rate: float | Column) -> list[Column]:
    rate_col = rate if isinstance(rate, Column) else F.lit(float(rate))
    derived = {
        "time": pad_time("time"),
        "transaction_date": assemble_date("year", "month", "day"),
        "amount_vnd": F.col("amount") * rate_col,
    }
    return [derived[c].alias(c) if c in derived else F.col(c) for c in STORE_COLUMNS]


def enrich(records: DataFrame, rate: float | Column) -> DataFrame:
    """Add transaction_date, pad the time to seconds and convert the amount to VND at ``rate``."""
    return records.select(*_enriched_columns(rate))


def route_and_enrich(records: DataFrame, rate: float | Column) -> DataFrame:
    """Rows labelled exactly 'No' or 'Yes', enriched, with their store ('data' or 'fraud') first.

    Any other label (other case, white space, null) reaches neither store and is dropped.
    """
    routed = records.select(store_of_label("is_fraud").alias("store"), *MESSAGE_COLUMNS)
    routed = routed.where(F.col("store").isNotNull())
    return routed.select("store", *_enriched_columns(rate))


def split_stores(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The non-fraud and fraud parts of routed rows, each with the 17 store columns."""
    data = routed.where(F.col("store") == STORE_DATA).select(*STORE_COLUMNS)
    fraud = routed.where(F.col("store") == STORE_FRAUD).select(*STORE_COLUMNS)
    return data, fraud

"""Restating stored VND amounts at one rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.schema import STORE_COLUMNS, STORE_DATA, STORE_FRAUD


def label_stores(store: DataFrame, fraud_store: DataFrame) -> DataFrame:
    """Both stores as one set of rows, each tagged with its store ('data' or 'fraud')."""
    data = store.select(F.lit(STORE_DATA).alias("store"), *STORE_COLUMNS)
    fraud = fraud_store.select(F.lit(STORE_FRAUD).alias("store"), *STORE_COLUMNS)
    return data.unionByName(fraud)


def restate_amount_vnd(rows: DataFrame, rate: float) -> DataFrame:
    """Every row unchanged except amount_vnd, recomputed as amount x ``rate``."""
    restated = F.col("amount") * F.lit(float(rate))
    return rows.select(
        *[restated.alias(c) if c == "amount_vnd" else F.col(c) for c in rows.columns]
    )
